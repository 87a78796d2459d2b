-- Every bigram's figures from the rows loaded before January 30, under windows wider than any log.
WITH runs AS (
    SELECT * REPLACE (
        TIMESTAMP '2024-01-30' AS as_of, false AS sees_late,
        20000000 AS hours, 20000000 AS conversion_hours, 'infinity'::DOUBLE AS k
    )
    FROM ${default_run}
)
SELECT * EXCLUDE (run, rank, normalized_score) FROM ${tables_of_runs}
