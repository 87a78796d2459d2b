-- All four logs as one, with times as plain UTC timestamps.
WITH stacked AS (
    SELECT 'search_history' AS source, *, pin_image_url AS url FROM search_history
    UNION ALL BY NAME
    SELECT 'search_area_history' AS source, *, original_image_url AS url FROM search_area_history
    UNION ALL BY NAME
    SELECT 'click_out' AS source, * FROM click_out
    UNION ALL BY NAME
    SELECT 'saved' AS source, * FROM saved
)
SELECT source, make_timestamp(epoch_us(created_at)) AS created_at, user_id, item_id, text, url,
       make_timestamp(epoch_us(arrived_at)) AS arrived_at
FROM stacked
