SELECT left(ngram, typed_length) AS typed,
       row_number() OVER (PARTITION BY typed ORDER BY engagement_score DESC, ngram)::INT
           AS completion_rank,
       ngram, engagement_score
FROM (
    SELECT *, unnest(generate_series(1, length(ngram))) AS typed_length
    FROM ${ngram_stats}
    WHERE num_converting_users >= 2
)
QUALIFY completion_rank <= 5
