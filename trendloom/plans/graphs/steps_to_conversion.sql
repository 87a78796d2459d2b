WITH RECURSIVE links AS ${query_reformulations},
reached(text, num_steps, next_text) USING KEY (text) AS (
    SELECT DISTINCT text, 0, NULL::TEXT FROM ${converted_searches}
    UNION ALL
    SELECT from_text, min(reached.num_steps) + 1, min(to_text)
    FROM reached
    JOIN links ON to_text = text
    WHERE from_text NOT IN (SELECT text FROM recurring.reached)
    GROUP BY from_text
)
SELECT * FROM (SELECT DISTINCT text FROM ${clean_searches}) LEFT JOIN reached USING (text)
