WITH published AS ${published_snapshots}, restated AS ${daily_snapshots}
SELECT as_of_date, ngram,
       CASE WHEN published.rank IS NULL THEN 'entered'
            WHEN restated.rank IS NULL THEN 'left'
            ELSE 'changed' END AS change,
       published.rank AS old_rank, restated.rank AS new_rank,
       published.engagement_score AS old_score, restated.engagement_score AS new_score
FROM published
FULL JOIN restated USING (as_of_date, ngram)
WHERE old_rank IS DISTINCT FROM new_rank OR old_score IS DISTINCT FROM new_score
