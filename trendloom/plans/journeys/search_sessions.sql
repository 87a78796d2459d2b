SELECT user_id, min(created_at) AS started_at, max(created_at) AS ended_at,
       count(*) AS num_searches, count(coalesce(clicked_at, saved_at)) AS num_converted,
       count(DISTINCT text) AS num_texts, first(text ORDER BY created_at, text) AS first_text
FROM ${searches_in_sessions}
GROUP BY user_id, session
