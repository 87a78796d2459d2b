WITH shown AS (FROM ${daily_snapshots} WHERE rank <= 10),
nights AS (SELECT DATE '2024-01-27' + unnest(range(5))::INT AS as_of_date)
SELECT as_of_date, count(entry) AS num_entries,
       concat(E'💅🏻 *Top 10 Search Trends over the last 24 hours*\n\n',
              string_agg(entry, '' ORDER BY rank)) AS message
FROM nights
LEFT JOIN ${shown_entries} USING (as_of_date)
GROUP BY as_of_date
