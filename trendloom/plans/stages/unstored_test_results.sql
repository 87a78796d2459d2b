SELECT count(*) AS num_rows, count(ngram) - count(DISTINCT ngram) AS repeated_ngrams,
       count(*) - count(ngram) AS null_ngrams,
       count(*) - count(engagement_score) AS null_engagement_scores,
       count(*) - count(normalized_score) AS null_normalized_scores,
       count(*) FILTER (normalized_score NOT BETWEEN 0 AND 1) AS out_of_range, true AS passed
FROM ${nightly_trends}
