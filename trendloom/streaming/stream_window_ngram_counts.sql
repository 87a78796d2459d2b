WITH windowed AS (
    SELECT *, time_bucket(INTERVAL 6 HOURS, created_at) - to_hours(unnest([0, 6, 12, 18]))
               AS window_start
    FROM ${clean_searches}
)
SELECT window_start, window_start + INTERVAL 24 HOURS AS window_end, ngram,
       count(*) AS num_occurrences, count(*) FILTER (is_image_area) AS num_area_occurrences
FROM windowed
JOIN ${text_bigrams} USING (text)
GROUP BY window_start, ngram
