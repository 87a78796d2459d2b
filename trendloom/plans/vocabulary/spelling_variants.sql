WITH tokens AS (
    SELECT token, count(DISTINCT user_id) AS num_users
    FROM ${clean_searches}
    JOIN (SELECT text, unnest(clean) AS token FROM ${text_words}) USING (text)
    GROUP BY token
)
SELECT DISTINCT ON (rare.token)
       rare.token, rare.num_users, common.token AS correction, common.num_users AS correction_users
FROM tokens AS rare
JOIN tokens AS common ON common.num_users >= 10 * rare.num_users
WHERE length(rare.token) >= 4 AND damerau_levenshtein(rare.token, common.token) = 1
ORDER BY common.num_users DESC, common.token
