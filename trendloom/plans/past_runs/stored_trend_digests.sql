-- An entry is null if one of its counts is.
WITH shown AS ${top_display_rows}
SELECT run_id, count(rank) AS num_entries,
       concat(format(E'💅🏻 *Top {} Search Trends over the last {}*\n\n',
                     top_k_display, lookback_label),
              string_agg(entry, '' ORDER BY rank)) AS message
FROM ${good_runs}
LEFT JOIN ${shown_entries} USING (run_id)
GROUP BY run_id, top_k_display, lookback_label
HAVING count(entry) = count(rank)
