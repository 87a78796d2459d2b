SELECT * FROM stored_trends
WHERE normalized_score < 0 OR normalized_score > 1 OR isnan(normalized_score)
