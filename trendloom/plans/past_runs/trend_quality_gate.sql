SELECT run_id, count(*) AS num_rows, count(DISTINCT ngram) FILTER (copies > 1) AS repeated_ngrams,
       count(*) - count(ngram) AS null_ngrams,
       count(*) - count(engagement_score) AS null_engagement_scores,
       count(*) - count(normalized_score) AS null_normalized_scores,
       count(*) FILTER (normalized_score NOT BETWEEN 0 AND 1) AS out_of_range,
       run_id NOT IN (SELECT run_id FROM ${trend_test_failures}) AS passed
FROM (SELECT *, count(*) OVER (PARTITION BY run_id, ngram) AS copies FROM stored_trends)
GROUP BY run_id
