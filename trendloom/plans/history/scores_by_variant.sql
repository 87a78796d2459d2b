-- The ranked phrases of a relation `credited`: attributed searches labelled with a `variant`.
WITH scored AS (
    SELECT variant, n, ngram, count(*) AS num_search_query_events,
           sum(num_click_out_events)::BIGINT AS num_click_out_events,
           sum(num_save_events)::BIGINT AS num_save_events,
           count(DISTINCT user_id) FILTER (engagement_weight > 0) AS num_converting_users,
           sum(engagement_weight) * num_converting_users AS engagement_score
    FROM ${identities_by_variant}
    JOIN ${text_phrases} USING (text)
    GROUP BY variant, n, ngram
)
SELECT n, row_number() OVER (PARTITION BY variant, n ORDER BY engagement_score DESC, ngram) AS rank,
       * EXCLUDE (n)
FROM scored
