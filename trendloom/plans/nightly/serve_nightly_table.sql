SELECT * EXCLUDE (as_of_date, rank)
FROM (VALUES (1, DATE '2024-01-29'), (2, DATE '2024-01-31'), (3, DATE '2024-01-31'))
    AS passes(pass_number, as_of_date)
JOIN ${daily_snapshots} USING (as_of_date)
