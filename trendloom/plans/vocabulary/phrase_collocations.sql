WITH margins AS (
    SELECT *, sum(num_occurrences) OVER () AS total,
           sum(num_occurrences) OVER (PARTITION BY words[1]) AS same_first,
           sum(num_occurrences) OVER (PARTITION BY words[2]) AS same_second
    FROM ${phrase_occurrences}
    WHERE n = 2
)
SELECT ngram, num_occurrences, num_occurrences * total / (same_first * same_second) AS lift,
       num_occurrences / same_first AS follow_share
FROM margins
WHERE num_occurrences >= 5
