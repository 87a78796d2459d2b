SELECT run_id,
       row_number() OVER (PARTITION BY run_id ORDER BY engagement_score DESC, ngram)::INT AS rank,
       stored_trends.* EXCLUDE (run_id)
FROM stored_trends
JOIN ${good_runs} USING (run_id)
QUALIFY rank <= top_k_display
