SELECT settings.*, started_at
FROM ${run_settings_check} AS settings
JOIN trend_runs USING (run_id)
ANTI JOIN ${trend_test_failures} USING (run_id)
WHERE status = 10 AND bad_setting IS NULL
