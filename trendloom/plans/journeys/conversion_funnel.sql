SELECT ['day_origin', 'day', 'origin', 'total'][1 + grouping(search_date, is_image_area)] AS level,
       search_date, is_image_area, count(*) AS num_searches, count(clicked_at) AS num_clicked,
       count(saved_at) AS num_saved, count(DISTINCT user_id) AS num_users,
       count(DISTINCT user_id) FILTER (converted) AS num_converting_users,
       avg(converted::INT) AS conversion_rate
FROM (
    SELECT *, created_at::DATE AS search_date,
           coalesce(clicked_at, saved_at) IS NOT NULL AS converted
    FROM ${attributed_searches}
)
GROUP BY CUBE (search_date, is_image_area)
HAVING count(*) > 0
