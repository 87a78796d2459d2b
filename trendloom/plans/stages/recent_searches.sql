SELECT * FROM ${merged_searches} WHERE created_at >= TIMESTAMP '2024-01-30'
