WITH runs AS (SELECT * REPLACE (false AS sees_late) FROM ${midnight_runs})
SELECT run.as_of::DATE AS as_of_date, * EXCLUDE (run) FROM ${tables_of_runs}
