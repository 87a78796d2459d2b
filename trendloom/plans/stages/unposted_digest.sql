WITH shown AS ${displayed_trends}
SELECT count(*) AS num_entries,
       concat(E'💅🏻 *Top 10 Search Trends over the last 24 hours*\n\n',
              string_agg(entry, '' ORDER BY rank)) AS message
FROM ${shown_entries}
