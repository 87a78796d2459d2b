WITH shown AS ${top_display_rows}
SELECT run_id, rank, entry FROM ${shown_entries} WHERE entry IS NOT NULL
