WITH words AS (
    SELECT text, position, coalesce(correction, token) AS word
    FROM (
        SELECT text, unnest(clean) AS token, generate_subscripts(clean, 1) AS position
        FROM ${text_words}
    )
    LEFT JOIN ${spelling_variants} USING (token)
), scored AS (
    SELECT a.word || ' ' || b.word AS ngram, count(*) AS num_search_query_events,
           sum(num_click_out_events)::BIGINT AS num_click_out_events,
           sum(num_save_events)::BIGINT AS num_save_events,
           count(DISTINCT user_id) FILTER (engagement_weight > 0) AS num_converting_users,
           sum(engagement_weight) * num_converting_users AS engagement_score
    FROM ${search_identities}
    JOIN words AS a USING (text)
    JOIN words AS b ON b.text = a.text AND b.position = a.position + 1
    GROUP BY ngram
), as_typed AS (SELECT ngram, engagement_score AS score_as_typed FROM ${bigram_scores})
SELECT row_number() OVER (ORDER BY engagement_score DESC, ngram)::INT AS rank, *
FROM scored
LEFT JOIN as_typed USING (ngram)
QUALIFY rank <= 100
