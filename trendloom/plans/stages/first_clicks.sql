SELECT user_id, item_id, first_click_at FROM ${first_conversions} WHERE first_click_at IS NOT NULL
