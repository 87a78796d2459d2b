WITH links AS (
    SELECT from_text AS src, to_text AS dst, num_users AS weight FROM ${query_reformulations}
), seeds AS (
    SELECT node, 1 / count(*) OVER () AS seed
    FROM (SELECT src AS node FROM links UNION SELECT dst FROM links)
)
SELECT node AS text, value AS importance FROM ${walked_values}
