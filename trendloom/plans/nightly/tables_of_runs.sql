-- The ranked table of every row of a relation `runs`, which is shaped like the default run.
WITH seen AS (
    SELECT runs AS run, events.*
    FROM runs
    JOIN (FROM ${stream_clean_searches} UNION ALL BY NAME FROM ${clean_conversions}) AS events
      ON created_at
         >= as_of - to_hours(CASE WHEN source IS NULL THEN hours ELSE conversion_hours END)
     AND (sees_future OR created_at < as_of)
     AND (sees_late OR arrived_at < as_of)
), credits AS (
    SELECT *, created_at <= min(created_at) FILTER (source = 'click_out') OVER pair AS clicked,
           created_at <= min(created_at) FILTER (source = 'saved') OVER pair AS saved
    FROM seen
    WINDOW pair AS (PARTITION BY run, user_id, item_id)
), identities AS (
    SELECT run, min(user_id) AS user_id, count(*) FILTER (clicked) AS clicks,
           count(*) FILTER (saved) AS saves, max(is_image_area) AS area, min(text) AS text
    FROM credits
    WHERE search_id IS NOT NULL
    GROUP BY run, search_id
), worded AS (
    SELECT *,
           [w FOR w IN clean IF length(w) >= run.min_letters AND w NOT IN run.more_stop_words]
               AS used,
           (clicks * run.per_click + saves * run.per_save) * pow(run.area_factor, area::INT)
               AS weight
    FROM identities
    JOIN ${text_words} USING (text)
), scored AS (
    SELECT run, array_to_string(used[start:start + run.n - 1], ' ') AS ngram,
           count(*) AS num_search_query_events, sum(clicks)::BIGINT AS num_click_out_events,
           sum(saves)::BIGINT AS num_save_events,
           count(DISTINCT user_id) FILTER (clicks + saves > 0) AS num_converting_users,
           sum(weight) * num_converting_users AS engagement_score
    FROM (SELECT *, unnest(range(1, len(used) - run.n + 2)) AS start FROM worded)
    GROUP BY run, ngram
), kept AS (
    SELECT row_number() OVER (PARTITION BY run ORDER BY engagement_score DESC, ngram)::INT AS rank,
           *
    FROM scored
    QUALIFY rank <= run.k
)
SELECT * FROM ${min_max_scaled}
