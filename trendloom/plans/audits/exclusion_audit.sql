WITH events AS (SELECT *, lower(trim(user_id, ${white_space})) AS loose_id FROM ${raw_events}),
entries AS (
    SELECT user_id, lower(trim(user_id, ${white_space})) AS loose_id, count(*) AS times_listed
    FROM excluded_user_ids
    GROUP BY user_id
), matches AS (
    SELECT entries.user_id, times_listed, created_at, starts_with(source, 'search') AS is_search,
           events.user_id = entries.user_id AS is_exact,
           source IS NOT NULL AND (events.user_id IN (FROM excluded_user_ids)) IS NOT TRUE
               AS is_missed
    FROM entries
    LEFT JOIN events USING (loose_id)
)
SELECT user_id, times_listed, count(*) FILTER (is_exact AND is_search) AS num_searches,
       count(*) FILTER (is_exact AND NOT is_search) AS num_conversions,
       max(created_at) FILTER (is_exact) AS last_seen_at,
       count(*) FILTER (is_missed) AS near_miss_rows
FROM matches
GROUP BY user_id, times_listed
