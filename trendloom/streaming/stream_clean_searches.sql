SELECT search_id, user_id, item_id, created_at, text, is_image_area, arrived_at
FROM ${identified_searches}
WHERE created_at IS NOT NULL AND user_id IS NOT NULL AND user_id <> ALL (FROM excluded_user_ids)
