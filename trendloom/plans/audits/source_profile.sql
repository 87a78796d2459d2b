WITH layout AS (
    SELECT source, unnest(['created_at', 'user_id', 'item_id', 'arrived_at']) AS column_name
    FROM ${log_names}
    UNION ALL SELECT 'search_history', unnest(['text', 'pin_image_url'])
    UNION ALL SELECT 'search_area_history', unnest(['text', 'original_image_url'])
    UNION ALL SELECT 'excluded_user_ids', 'user_id'
), records AS (
    FROM ${raw_events}
    UNION ALL BY NAME SELECT 'excluded_user_ids' AS source, * FROM excluded_user_ids
), cells AS (
    SELECT layout.*, records.source IS NOT NULL AS is_row,
           CASE column_name WHEN 'created_at' THEN created_at::TEXT
                            WHEN 'arrived_at' THEN arrived_at::TEXT
                            WHEN 'user_id' THEN user_id
                            WHEN 'item_id' THEN item_id
                            WHEN 'text' THEN text
                            ELSE url END AS cell
    FROM layout
    LEFT JOIN records ON records.source = layout.source
)
SELECT source, column_name, count(*) FILTER (is_row) AS num_rows,
       num_rows - count(cell) AS num_nulls,
       count(*) FILTER (trim(cell, ${white_space}) = '') AS num_blank,
       count(DISTINCT cell) AS num_distinct, max(copies) AS top_value_rows,
       max(length(cell)) FILTER (NOT ends_with(column_name, '_at'))::INT AS max_length
FROM (SELECT *, count(cell) OVER (PARTITION BY source, column_name, cell) AS copies FROM cells)
GROUP BY source, column_name
