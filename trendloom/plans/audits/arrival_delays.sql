SELECT source, created_at::DATE AS event_date, count(*) AS num_rows,
       count(*) FILTER (delay < 0) AS num_ahead,
       count(*) FILTER (arrived_at::DATE > created_at::DATE) AS num_missed_run,
       list(delay ORDER BY delay)[(num_rows + 1) // 2] AS median_delay,
       list(delay ORDER BY delay)[(99 * num_rows + 99) // 100] AS p99_delay,
       max(delay) AS max_delay
FROM (SELECT *, date_diff('microsecond', created_at, arrived_at) / 1e6 AS delay FROM ${raw_events})
WHERE created_at IS NOT NULL
GROUP BY source, event_date
