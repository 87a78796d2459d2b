WITH runs AS (
    SELECT * REPLACE (unnest([1, 2, 3]) AS n)
    FROM (SELECT * REPLACE (unnest([6, 24, 168]) AS hours) FROM ${default_run})
)
SELECT format('trends_{}grams_{}h_top100', run.n, run.hours) AS table_name, * EXCLUDE (run, rank)
FROM ${tables_of_runs}
