SELECT DISTINCT source, search_id, item_id,
       s.created_at AS searched_at, c.created_at AS converted_at
FROM ${clean_searches} AS s
JOIN ${raw_conversions} AS c USING (user_id, item_id)
WHERE c.created_at BETWEEN s.created_at AND s.created_at + INTERVAL 1 HOUR
