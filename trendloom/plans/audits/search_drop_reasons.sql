WITH judged AS (
    SELECT source, user_id,
           CASE WHEN user_id IS NULL THEN 'anonymous'
                WHEN (user_id IN (FROM excluded_user_ids)) IS NOT FALSE THEN 'excluded'
                WHEN created_at IS NULL THEN 'no_time'
                WHEN created_at < TIMESTAMP '2024-01-30' THEN 'too_old'
                WHEN clean IS NULL THEN 'blank_text'
                WHEN len(clean) < 2 THEN 'too_few_tokens'
                ELSE 'kept' END AS outcome
    FROM (SELECT * REPLACE (lower(trim(text, ${white_space})) AS text) FROM ${raw_events})
    LEFT JOIN ${text_words} USING (text)
    WHERE source IN ('search_history', 'search_area_history')
)
SELECT source, outcome, count(*) AS num_rows, count(DISTINCT user_id) AS num_users,
       count(*) / sum(count(*)) OVER (PARTITION BY source) AS share
FROM judged
GROUP BY source, outcome
