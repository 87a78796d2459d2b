WITH runs AS (SELECT * REPLACE (50 AS k) FROM ${default_run})
SELECT * EXCLUDE (run, rank) FROM ${tables_of_runs}
