WITH without_repeats AS (
    WITH search_history AS (
        SELECT DISTINCT * REPLACE (created_at AS arrived_at) FROM search_history
    ), search_area_history AS (
        SELECT DISTINCT * REPLACE (created_at AS arrived_at) FROM search_area_history
    )
    SELECT ngram, engagement_score AS score_without_repeats FROM ${bigram_scores}
)
SELECT ngram, engagement_score, score_without_repeats,
       engagement_score / score_without_repeats AS inflation
FROM ${bigram_scores}
JOIN without_repeats USING (ngram)
WHERE engagement_score <> score_without_repeats
