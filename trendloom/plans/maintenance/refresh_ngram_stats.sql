SELECT ngram,
       CASE WHEN former.ngram IS NULL THEN 'insert'
            WHEN present.ngram IS NULL THEN 'delete'
            ELSE 'update' END AS change,
       former.engagement_score AS old_score, present.* EXCLUDE (ngram)
FROM ${initial_bigram_scores} AS former
FULL JOIN ${bigram_scores} AS present USING (ngram)
WHERE former IS DISTINCT FROM present
