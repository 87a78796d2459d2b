SELECT source, created_at::DATE AS event_date,
       count(*) FILTER (user_id IN (FROM excluded_user_ids)) AS rows_removed,
       count(*) - count(*) FILTER (user_id IN (FROM excluded_user_ids)) AS rows_kept
FROM ${raw_events}
GROUP BY source, event_date
