SELECT *
FROM ${raw_conversions}
WHERE COLUMNS(*) IS NOT NULL AND user_id <> ALL (FROM excluded_user_ids)
