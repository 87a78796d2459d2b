WITH weighed AS (
    SELECT text, user_id,
           ((clicked_at IS NOT NULL)::INT + 3 * (saved_at IS NOT NULL)::INT)
               * (1 + is_image_area::INT) AS weight,
           greatest(date_diff('microsecond', created_at, TIMESTAMP '2024-01-31'), 0) / 86400e6
               AS age
    FROM ${converted_searches}
)
SELECT ngram, sum(weight * pow(0.5, age)) AS decayed_weight,
       count(DISTINCT user_id) AS num_converting_users,
       decayed_weight * num_converting_users AS decayed_score
FROM weighed
JOIN ${text_bigrams} USING (text)
GROUP BY ngram
