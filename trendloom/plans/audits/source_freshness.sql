WITH checks AS (
    SELECT source, TIMESTAMP '2024-01-31' + to_hours(6 * unnest(range(7))) AS checked_at
    FROM ${log_names}
)
SELECT source, checked_at, max(created_at) AS newest_created_at,
       date_diff('microsecond', newest_created_at, checked_at) / 3600e6 AS age_hours,
       CASE WHEN age_hours <= 12 THEN 'pass' WHEN age_hours <= 24 THEN 'warn' ELSE 'error' END
           AS status
FROM checks
LEFT JOIN ${raw_events} USING (source)
GROUP BY source, checked_at
