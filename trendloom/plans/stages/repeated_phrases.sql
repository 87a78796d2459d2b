SELECT run_id, ngram, count(*) AS num_rows FROM stored_trends GROUP BY ALL HAVING count(ngram) > 1
