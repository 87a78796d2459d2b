WITH failing AS (
    SELECT *, 'unique_ngram' AS test_name
    FROM stored_trends SEMI JOIN ${repeated_phrases} USING (run_id, ngram)
    UNION ALL
    SELECT *, 'not_null_ngram' FROM stored_trends WHERE ngram IS NULL
    UNION ALL
    SELECT *, 'not_null_engagement_score' FROM stored_trends WHERE engagement_score IS NULL
    UNION ALL
    SELECT *, 'not_null_normalized_score' FROM stored_trends WHERE normalized_score IS NULL
    UNION ALL
    SELECT *, 'range_normalized_score' FROM ${out_of_range_rows}
)
SELECT run_id, test_name, ngram, count(*) AS num_rows FROM failing GROUP BY ALL
