-- A time last changes on the day when the first copy of the earliest conversion arrives.
WITH per_log AS (
    SELECT user_id, item_id, min(arrived_at) AS first_arrival,
           first(arrived_at ORDER BY created_at, arrived_at) AS deciding_arrival
    FROM ${clean_conversions}
    GROUP BY source, user_id, item_id
)
SELECT firsts.*, min(first_arrival)::DATE AS inserted_on, max(deciding_arrival)::DATE AS changed_on
FROM ${first_conversions} AS firsts
JOIN per_log USING (user_id, item_id)
GROUP BY ALL
