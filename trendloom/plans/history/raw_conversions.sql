SELECT source, user_id, item_id, created_at, arrived_at
FROM ${raw_events}
WHERE source IN ('click_out', 'saved')
