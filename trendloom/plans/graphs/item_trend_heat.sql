WITH pairs AS (
    SELECT 'phrase ' || ngram AS phrase, 'item ' || item_id AS item, item_id,
           count(DISTINCT user_id) AS weight
    FROM ${converted_searches}
    JOIN ${text_bigrams} USING (text)
    GROUP BY ALL
), links AS (
    SELECT phrase AS src, item AS dst, weight FROM pairs
    UNION ALL SELECT item, phrase, weight FROM pairs
), seeds AS (
    SELECT node, coalesce(engagement_score / nullif(sum(engagement_score) OVER (), 0), 0) AS seed
    FROM (SELECT DISTINCT src AS node FROM links)
    LEFT JOIN ${top_bigrams} ON node = 'phrase ' || ngram
)
SELECT item_id, value AS heat, count(*) AS num_phrases
FROM pairs
JOIN ${walked_values} ON node = item
GROUP BY ALL
