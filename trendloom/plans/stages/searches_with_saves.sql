SELECT * EXCLUDE (clicked_at) FROM ${attributed_searches}
