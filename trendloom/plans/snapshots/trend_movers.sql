WITH tonight AS ${daily_snapshots},
previous AS (SELECT * REPLACE (as_of_date + 1 AS as_of_date) FROM tonight)
SELECT as_of_date, ngram,
       CASE WHEN previous.rank IS NULL THEN 'new'
            WHEN tonight.rank IS NULL THEN 'out'
            WHEN tonight.rank < previous.rank THEN 'up'
            WHEN tonight.rank > previous.rank THEN 'down'
            ELSE 'same' END AS movement,
       tonight.rank, previous.rank AS previous_rank,
       tonight.engagement_score, previous.engagement_score AS previous_score
FROM tonight
FULL JOIN previous USING (as_of_date, ngram)
WHERE as_of_date BETWEEN DATE '2024-01-19' AND DATE '2024-01-31'
