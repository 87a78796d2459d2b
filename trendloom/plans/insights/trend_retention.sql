WITH visits AS (
    SELECT ngram, user_id, created_at::DATE AS day,
           min(day) OVER (PARTITION BY ngram, user_id) AS first_day
    FROM ${clean_searches}
    JOIN ${text_bigrams} USING (text)
)
SELECT ngram, count(DISTINCT user_id) AS num_users,
       count(DISTINCT user_id) FILTER (day - first_day BETWEEN 1 AND 7) AS num_returning_users,
       num_returning_users / num_users AS return_rate
FROM visits
WHERE first_day <= DATE '2024-01-23'
GROUP BY ngram
HAVING num_users >= 10
