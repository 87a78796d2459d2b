WITH checks AS (
    SELECT source, TIMESTAMP '2024-01-17' + to_hours(unnest(range(1, 337))) AS checked_at
    FROM ${log_names}
)
SELECT checks.source, checked_at, count(arrived_at) AS rows_loaded,
       max(created_at) AS newest_created_at,
       CASE WHEN newest_created_at >= checked_at - INTERVAL 12 HOURS THEN 'pass'
            WHEN newest_created_at >= checked_at - INTERVAL 24 HOURS THEN 'warn'
            ELSE 'error' END AS status
FROM checks
LEFT JOIN ${raw_events} AS events ON events.source = checks.source AND arrived_at <= checked_at
GROUP BY checks.source, checked_at
