SELECT ngram, created_at::DATE AS search_date, count(DISTINCT user_id) AS num_users
FROM ${clean_searches}
JOIN ${text_bigrams} USING (text)
GROUP BY ALL
