SELECT * FROM stored_trends
WHERE ngram IS NULL OR engagement_score IS NULL OR normalized_score IS NULL
