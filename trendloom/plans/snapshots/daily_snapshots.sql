WITH runs AS ${midnight_runs}
SELECT run.as_of::DATE AS as_of_date, * EXCLUDE (run) FROM ${tables_of_runs}
