WITH credited AS (SELECT is_image_area AS variant, * FROM ${attributed_searches}),
bigrams AS (FROM ${scores_by_variant} WHERE n = 2)
SELECT ngram, plain.rank AS plain_rank, plain.engagement_score AS plain_score,
       area.rank AS area_rank, area.engagement_score AS area_score
FROM (FROM bigrams WHERE NOT variant) AS plain
FULL JOIN (FROM bigrams WHERE variant) AS area USING (ngram)
WHERE plain.rank <= 100 OR area.rank <= 100
