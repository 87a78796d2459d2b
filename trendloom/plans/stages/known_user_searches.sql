SELECT * FROM ${merged_searches} WHERE user_id IS NOT NULL
