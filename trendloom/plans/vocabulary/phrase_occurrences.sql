SELECT n, ngram, string_split(ngram, ' ') AS words, count(*) AS num_occurrences
FROM (SELECT min(text) AS text FROM ${clean_searches} GROUP BY search_id)
JOIN ${text_phrases} USING (text)
GROUP BY n, ngram
