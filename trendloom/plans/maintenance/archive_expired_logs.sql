WITH credited AS (
    SELECT created_at::DATE AS variant, * FROM ${attributed_searches}
    WHERE created_at < '2024-01-24'
)
SELECT variant AS search_date, ngram, num_search_query_events, num_click_out_events,
       num_save_events, num_converting_users, engagement_score
FROM ${scores_by_variant}
WHERE n = 2
