SELECT DISTINCT source, user_id, item_id, created_at
FROM ${raw_conversions}
WHERE created_at IS NOT NULL
