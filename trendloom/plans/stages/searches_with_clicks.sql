SELECT * EXCLUDE (saved_at) FROM ${attributed_searches}
