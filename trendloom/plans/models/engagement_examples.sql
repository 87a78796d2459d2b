-- The rows that the engagement weights are fitted to: four predictors and the target.
WITH days AS (
    SELECT ngram, created_at::DATE AS day, count(DISTINCT user_id) AS users,
           count(clicked_at) FILTER (NOT is_image_area) AS plain_clicks,
           count(saved_at) FILTER (NOT is_image_area) AS plain_saves,
           count(clicked_at) FILTER (is_image_area) AS area_clicks,
           count(saved_at) FILTER (is_image_area) AS area_saves
    FROM ${converted_searches}
    JOIN ${distinct_text_bigrams} USING (text)
    GROUP BY ALL
)
SELECT today.* EXCLUDE (ngram, day, users), coalesce(tomorrow.users, 0) AS next_users
FROM days AS today
LEFT JOIN days AS tomorrow ON tomorrow.ngram = today.ngram AND tomorrow.day = today.day + 1
WHERE today.day BETWEEN DATE '2024-01-17' AND DATE '2024-01-29'
