WITH resolved AS (
    SELECT run_id, coalesce(ngrams_n, 2) AS ngrams_n,
           coalesce(lookback_hours, 24) AS lookback_hours,
           coalesce(top_k, 100) AS top_k, coalesce(top_k_display, 10) AS top_k_display
    FROM trend_runs
)
SELECT *,
       CASE WHEN ngrams_n < 1 THEN 'ngrams_n'
            WHEN lookback_hours < 1 THEN 'lookback_hours'
            WHEN top_k < 1 THEN 'top_k'
            WHEN top_k_display < 1 THEN 'top_k_display' END AS bad_setting,
       CASE WHEN bad_setting IS NULL
            THEN format('trends_{}grams_{}h_top{}', ngrams_n, lookback_hours, top_k)
       END AS table_name,
       CASE WHEN bad_setting IS NOT NULL THEN NULL
            WHEN lookback_hours <= 24 THEN lookback_hours || ' hours'
            ELSE (lookback_hours // 24) || ' days' END AS lookback_label
FROM resolved
