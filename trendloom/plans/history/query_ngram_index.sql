SELECT * FROM ${text_phrases} WHERE text IN (SELECT text FROM ${clean_searches})
