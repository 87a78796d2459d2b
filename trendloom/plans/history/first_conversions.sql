SELECT user_id, item_id,
       min(created_at) FILTER (source = 'click_out') AS first_click_at,
       min(created_at) FILTER (source = 'saved') AS first_save_at
FROM ${clean_conversions}
GROUP BY ALL
