WITH runs AS (
    SELECT * REPLACE (
        1 AS n, 336 AS hours, 672 AS conversion_hours, 500 AS k, 0.5 AS per_click, 4.0 AS per_save,
        1.5 AS area_factor, 4 AS min_letters, ['test', 'demo', 'debug'] AS more_stop_words
    )
    FROM ${default_run}
)
SELECT * EXCLUDE (run, rank) FROM ${tables_of_runs}
