WITH uses AS (
    SELECT search_id, engagement_weight > 0 AS converted, unnest(words) AS token,
           unnest(words[2:]) AS follower
    FROM ${search_identities}
    JOIN ${text_words} USING (text)
), chances AS (
    SELECT token, count(*) / sum(count(*)) OVER (PARTITION BY token) AS p
    FROM uses
    WHERE follower IS NOT NULL
    GROUP BY token, follower
)
SELECT token,
       CASE WHEN token IN ${stop_words} THEN 'stop'
            WHEN length(token) < 3 THEN 'short'
            ELSE 'kept' END AS treatment,
       count(DISTINCT search_id) AS num_identities,
       count(DISTINCT search_id) FILTER (converted) / num_identities AS conversion_rate,
       next_entropy
FROM uses
LEFT JOIN (SELECT token, sum(p * log2(1 / p)) AS next_entropy FROM chances GROUP BY ALL)
    USING (token)
GROUP BY token, next_entropy
