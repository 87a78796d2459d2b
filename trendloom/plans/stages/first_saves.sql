SELECT user_id, item_id, first_save_at FROM ${first_conversions} WHERE first_save_at IS NOT NULL
