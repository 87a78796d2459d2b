-- The phrases of one to three words in every distinct text.
WITH starts AS (
    SELECT text, clean, n, unnest(range(1, len(clean) - n + 2))::INT AS position
    FROM (SELECT *, unnest([1, 2, 3]) AS n FROM ${text_words})
)
SELECT text, n, position, array_to_string(clean[position:position + n - 1], ' ') AS ngram
FROM starts
