WITH runs AS (SELECT * REPLACE (3 AS n, 168 AS hours, 200 AS k) FROM ${default_run})
SELECT * EXCLUDE (run, rank) FROM ${tables_of_runs}
