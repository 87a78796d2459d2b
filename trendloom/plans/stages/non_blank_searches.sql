SELECT * FROM ${merged_searches} WHERE trim(text, ${white_space}) <> ''
