WITH kept AS (SELECT 1 AS run, * FROM ${top_bigrams})
SELECT * EXCLUDE (run) FROM ${min_max_scaled}
