SELECT DISTINCT ON (source, c.user_id, c.item_id, c.created_at)
       source, c.user_id, c.item_id, c.created_at AS converted_at, search_id,
       s.created_at AS searched_at
FROM ${clean_conversions} AS c
LEFT JOIN ${clean_searches} AS s
  ON s.user_id = c.user_id AND s.item_id = c.item_id
 AND s.created_at BETWEEN c.created_at - INTERVAL 48 HOURS AND c.created_at
ORDER BY s.created_at DESC, search_id
