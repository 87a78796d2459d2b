SELECT * FROM ${attributed_searches} WHERE coalesce(clicked_at, saved_at) IS NOT NULL
