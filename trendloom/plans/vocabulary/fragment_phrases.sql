WITH phrases AS ${phrase_occurrences},
extensions AS (
    SELECT unnest([words[:-2], words[2:]]) AS words, ngram AS full_phrase,
           num_occurrences AS full_occurrences
    FROM phrases
    WHERE n > 1
)
SELECT DISTINCT ON (ngram) ngram, num_occurrences, full_phrase, full_occurrences
FROM phrases
JOIN extensions USING (words)
WHERE num_occurrences >= 5 AND 5 * full_occurrences >= 4 * num_occurrences
ORDER BY full_occurrences DESC, full_phrase
