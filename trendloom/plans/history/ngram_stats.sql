WITH credited AS (SELECT 'all' AS variant, * FROM ${attributed_searches})
SELECT * EXCLUDE (variant) FROM ${scores_by_variant}
