WITH runs AS (
    SELECT *, ARRAY(SELECT ngram FROM stored_trends WHERE run_id = good.run_id) AS phrases
    FROM ${good_runs} AS good
), paired AS (
    SELECT *, lag(run_id) OVER in_order AS previous_run_id, lag(phrases) OVER in_order AS former,
           len(list_intersect(phrases, former)) AS kept
    FROM runs
    WINDOW in_order AS (PARTITION BY table_name ORDER BY started_at, run_id)
)
SELECT run_id, table_name, previous_run_id, len(phrases) - kept AS num_added, kept AS num_kept,
       len(former) - kept AS num_dropped,
       (num_added + num_dropped) / greatest(num_added + kept + num_dropped, 1) AS turnover
FROM paired
WHERE previous_run_id IS NOT NULL
