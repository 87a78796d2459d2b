SELECT source, user_id, item_id, s.created_at AS searched_at,
       min(c.created_at) AS first_converted_at,
       min(c.created_at) FILTER (c.created_at >= s.created_at) AS next_converted_at
FROM ${clean_searches} AS s
JOIN ${clean_conversions} AS c USING (user_id, item_id)
GROUP BY source, user_id, item_id, s.created_at
HAVING first_converted_at < searched_at AND next_converted_at IS NOT NULL
