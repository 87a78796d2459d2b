WITH numbered AS (
    SELECT *, as_of_date - row_number() OVER (PARTITION BY ngram ORDER BY as_of_date)::INT AS spell
    FROM ${daily_snapshots}
)
SELECT ngram, min(as_of_date) AS first_date, max(as_of_date) AS last_date,
       count(*)::INT AS num_days, min(rank) AS best_rank,
       first(as_of_date ORDER BY rank, as_of_date) AS best_date,
       last_date = DATE '2024-01-31' AS is_current
FROM numbered
GROUP BY ngram, spell
