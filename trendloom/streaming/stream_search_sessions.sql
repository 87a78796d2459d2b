SELECT user_id, min(created_at) AS started_at, max(created_at) AS ended_at,
       count(*) AS num_searches, count(*) FILTER (is_image_area) AS num_area_searches
FROM ${searches_in_sessions}
GROUP BY user_id, session
