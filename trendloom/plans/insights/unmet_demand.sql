SELECT ngram, count(DISTINCT user_id) AS num_users,
       count(DISTINCT user_id) FILTER (engagement_weight > 0) AS num_converting_users,
       num_users - num_converting_users AS missed_users,
       num_converting_users / num_users AS conversion_rate
FROM ${search_identities}
JOIN ${text_bigrams} USING (text)
GROUP BY ngram
HAVING num_users >= 10 AND 10 * num_converting_users <= num_users
