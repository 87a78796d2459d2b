WITH runs AS ${default_run}
SELECT * EXCLUDE (run, rank), rank FROM ${tables_of_runs}
