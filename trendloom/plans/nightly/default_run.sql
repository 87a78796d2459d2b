-- The settings of the nightly run, as one row.
SELECT TIMESTAMP '2024-01-31' AS as_of, 2 AS n, 24 AS hours, 48 AS conversion_hours, 100 AS k,
       1.0 AS per_click, 3.0 AS per_save, 2.0 AS area_factor, 3 AS min_letters,
       []::TEXT[] AS more_stop_words, true AS sees_future, true AS sees_late
