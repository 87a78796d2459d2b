SELECT created_at, user_id, item_id, text, url AS search_image_url, arrived_at,
       source = 'search_area_history' AS is_image_area
FROM ${raw_events}
WHERE source IN ('search_history', 'search_area_history')
