WITH items AS (
    SELECT ngram, item_id, count(clicked_at) AS num_clicks, count(saved_at) AS num_saves,
           count(DISTINCT user_id) AS num_users
    FROM ${converted_searches}
    JOIN ${distinct_text_bigrams} USING (text)
    SEMI JOIN ${top_bigrams} USING (ngram)
    GROUP BY ALL
)
SELECT ngram,
       row_number() OVER (PARTITION BY ngram ORDER BY num_clicks + 3 * num_saves DESC, item_id)::INT
           AS item_rank,
       * EXCLUDE (ngram)
FROM items
QUALIFY item_rank <= 5
