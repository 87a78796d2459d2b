SELECT created_at, user_id, item_id, text, url AS pin_image_url, arrived_at
FROM ${raw_events}
WHERE source = 'search_history'
