WITH winners AS (
    SELECT DISTINCT ON (table_name) table_name, run_id
    FROM ${good_runs}
    ORDER BY started_at DESC, run_id DESC
)
SELECT * FROM winners JOIN stored_trends USING (run_id)
