WITH adoptions AS (
    SELECT ngram, min(created_at) AS adopted_at
    FROM ${clean_searches}
    JOIN ${text_bigrams} USING (text)
    GROUP BY ngram, user_id
)
SELECT ngram, min(adopted_at) AS first_seen_at,
       list(adopted_at ORDER BY adopted_at)[3] AS third_user_at, count(*) AS num_users
FROM adoptions
GROUP BY ngram
HAVING first_seen_at >= TIMESTAMP '2024-01-28' AND num_users >= 3
