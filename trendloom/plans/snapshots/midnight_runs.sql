SELECT * REPLACE (
    TIMESTAMP '2024-01-18' + to_days(unnest(range(14))) AS as_of, false AS sees_future
)
FROM ${default_run}
