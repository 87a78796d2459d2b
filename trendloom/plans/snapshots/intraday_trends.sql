WITH runs AS (
    SELECT * REPLACE (
        TIMESTAMP '2024-01-18' + to_hours(6 * unnest(range(53))) AS as_of,
        false AS sees_future, 10 AS k
    )
    FROM ${default_run}
)
SELECT run.as_of, * EXCLUDE (run, normalized_score) FROM ${tables_of_runs}
