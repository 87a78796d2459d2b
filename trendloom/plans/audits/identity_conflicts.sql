SELECT search_id, count(*) FILTER (NOT is_image_area) AS plain_rows,
       count(*) FILTER (is_image_area) AS area_rows,
       count(DISTINCT (user_id, coalesce(search_image_url, ''), text)) AS num_variants
FROM ${identified_searches}
WHERE created_at IS NOT NULL AND user_id IS NOT NULL AND user_id <> ALL (FROM excluded_user_ids)
GROUP BY search_id
HAVING least(plain_rows, area_rows) > 0 OR num_variants > 1
