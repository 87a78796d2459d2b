WITH shares AS (
    SELECT text,
           CASE WHEN clicked_at IS NULL THEN 0 ELSE 1 / count(clicked_at) OVER pair END AS click,
           CASE WHEN saved_at IS NULL THEN 0 ELSE 1 / count(saved_at) OVER pair END AS save
    FROM ${converted_searches}
    WINDOW pair AS (PARTITION BY user_id, item_id)
)
SELECT ngram, sum(click) AS click_credit, sum(save) AS save_credit,
       click_credit + 3 * save_credit AS weighted_credit
FROM shares
JOIN ${distinct_text_bigrams} USING (text)
GROUP BY ngram
