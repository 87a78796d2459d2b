WITH contributions AS (
    SELECT ngram, user_id, sum(engagement_weight) AS part,
           part / sum(part) OVER (PARTITION BY ngram) AS share
    FROM ${search_identities}
    JOIN ${text_bigrams} USING (text)
    GROUP BY ngram, user_id
    HAVING part > 0
)
SELECT ngram, count(*) AS num_converting_users,
       first(user_id ORDER BY part DESC, user_id) AS top_user_id, max(share) AS top_user_share,
       sum(share * share) AS concentration,
       (sum(part) - max(part)) * (count(*) - 1) AS score_without_top_user
FROM contributions
GROUP BY ngram
