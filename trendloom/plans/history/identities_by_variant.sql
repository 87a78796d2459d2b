-- The search identities of a relation `credited`: attributed searches labelled with a `variant`.
SELECT variant, search_id, min(user_id) AS user_id, min(text) AS text,
       max(is_image_area) AS is_image_area, count(*) AS num_rows,
       count(clicked_at) AS num_click_out_events, count(saved_at) AS num_save_events,
       (count(clicked_at) + 3 * count(saved_at))::DOUBLE * (1 + max(is_image_area::INT))
           AS engagement_weight
FROM credited
GROUP BY variant, search_id
