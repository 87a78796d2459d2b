-- Each distinct text with all its tokens and with its clean ones.
WITH split AS (
    SELECT text, regexp_extract_all(text, '[a-z]+') AS words
    FROM (SELECT DISTINCT text FROM ${normalized_searches})
)
SELECT *, [w FOR w IN words IF length(w) > 2 AND w NOT IN ${stop_words}] AS clean FROM split
