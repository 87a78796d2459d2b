WITH halves AS (
    SELECT half, ngram, sum(engagement_weight) * count(DISTINCT user_id) AS score
    FROM (SELECT *, unnest(range(1, 65)) AS half FROM ${search_identities})
    JOIN ${text_bigrams} USING (text)
    WHERE engagement_weight > 0 AND sha256(user_id)[half] < '8'
    GROUP BY half, ngram
)
SELECT ngram, count(*) / 64 AS shown_share, min(rank)::INT AS best_rank
FROM (SELECT *, rank() OVER (PARTITION BY half ORDER BY score DESC, ngram) AS rank FROM halves)
WHERE rank <= 10
GROUP BY ngram
