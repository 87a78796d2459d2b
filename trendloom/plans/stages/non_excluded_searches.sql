SELECT * FROM ${known_user_searches} WHERE user_id <> ALL (FROM excluded_user_ids)
