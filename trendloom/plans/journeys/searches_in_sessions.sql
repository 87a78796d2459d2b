-- The attributed searches, numbered by session within each user.
WITH gaps AS (
    SELECT *, created_at > lag(created_at) OVER in_order + INTERVAL 30 MINUTES AS after_pause
    FROM ${attributed_searches}
    WINDOW in_order AS (PARTITION BY user_id ORDER BY created_at)
)
SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY user_id ORDER BY created_at) AS session
FROM gaps
