SELECT searches.*,
       CASE WHEN created_at <= first_click_at THEN first_click_at END AS clicked_at,
       CASE WHEN created_at <= first_save_at THEN first_save_at END AS saved_at
FROM ${clean_searches} AS searches
LEFT JOIN ${first_conversions} USING (user_id, item_id)
