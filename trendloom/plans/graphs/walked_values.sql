-- Twenty PageRank iterations over the relations links(src, dst, weight) and seeds(node, seed).
WITH RECURSIVE shares AS (
    SELECT src, dst, weight / sum(weight) OVER (PARTITION BY src) AS share FROM links
), walk(step, node, value) AS (
    SELECT 0, node, seed FROM seeds
    UNION ALL (
        WITH inflows AS (
            SELECT dst, sum(value * coalesce(share, 1)) AS inflow
            FROM walk LEFT JOIN shares ON src = node
            GROUP BY dst
        )
        SELECT step + 1, node, 0.15 * seed + 0.85 * (
            coalesce(inflow, 0) + seed * coalesce((SELECT inflow FROM inflows WHERE dst IS NULL), 0)
        )
        FROM walk JOIN seeds USING (node) LEFT JOIN inflows ON dst = node
        WHERE step < 20
    )
)
SELECT node, value FROM walk WHERE step = 20
