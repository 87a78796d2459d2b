SELECT run_id, lookback_hours, lookback_label FROM ${run_settings_check}
