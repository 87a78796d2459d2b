WITH paced AS (
    SELECT user_id,
           count(*) OVER (
               PARTITION BY user_id ORDER BY epoch_us(created_at)
               RANGE BETWEEN CURRENT ROW AND 59999999 FOLLOWING
           ) AS in_minute,
           count(DISTINCT hour(created_at)) OVER (PARTITION BY user_id, created_at::DATE) AS hours
    FROM ${known_user_searches}
    WHERE created_at IS NOT NULL
)
SELECT user_id, count(*) AS num_searches, max(in_minute) AS peak_minute,
       max(hours)::INT AS peak_day_hours, (user_id IN (FROM excluded_user_ids)) IS TRUE AS is_listed
FROM paced
GROUP BY user_id
HAVING peak_minute >= 30 OR peak_day_hours >= 20
