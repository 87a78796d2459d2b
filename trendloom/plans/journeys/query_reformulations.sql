WITH steps AS (
    SELECT user_id, lag(text) OVER in_order AS from_text, text AS to_text
    FROM (SELECT DISTINCT user_id, created_at, text FROM ${clean_searches})
    WINDOW in_order AS (PARTITION BY user_id ORDER BY created_at, text)
    QUALIFY from_text <> to_text
        AND created_at <= lag(created_at) OVER in_order + INTERVAL 30 MINUTES
), texts AS ${text_words}
SELECT from_text, to_text,
       CASE WHEN NOT list_has_any(a.clean, b.clean) THEN 'unrelated'
            WHEN list_has_all(a.clean, b.clean) AND list_has_all(b.clean, a.clean) THEN 'same'
            WHEN list_has_all(b.clean, a.clean) THEN 'narrowed'
            WHEN list_has_all(a.clean, b.clean) THEN 'broadened'
            ELSE 'swapped' END AS kind,
       count(*) AS num_steps, count(DISTINCT user_id) AS num_users
FROM steps
JOIN texts AS a ON a.text = from_text
JOIN texts AS b ON b.text = to_text
GROUP BY ALL
