SELECT source, created_at::DATE AS event_date, count(*) AS num_rows,
       count(DISTINCT user_id) AS num_users, max(arrived_at) AS last_arrived_at
FROM ${raw_events}
GROUP BY ALL
