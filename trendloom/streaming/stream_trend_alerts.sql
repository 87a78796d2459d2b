WITH searchers AS (
    SELECT created_at::DATE AS search_date, ngram, user_id, min(created_at) AS first_at
    FROM ${clean_searches}
    JOIN ${text_bigrams} USING (text)
    GROUP BY ALL
)
SELECT search_date, ngram, first_at AS reached_at
FROM searchers
QUALIFY row_number() OVER (PARTITION BY search_date, ngram ORDER BY first_at) = 5
