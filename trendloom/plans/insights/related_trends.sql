WITH members AS (
    SELECT ngram, user_id, count(*) OVER (PARTITION BY ngram) AS audience
    FROM ${clean_searches}
    JOIN ${text_bigrams} USING (text)
    SEMI JOIN ${top_bigrams} USING (ngram)
    GROUP BY ngram, user_id
), pairs AS (
    SELECT a.ngram, b.ngram AS related_ngram, count(*) AS shared_users,
           count(*) / (a.audience + b.audience - count(*)) AS jaccard
    FROM members AS a
    JOIN members AS b USING (user_id)
    WHERE NOT list_has_any(string_split(a.ngram, ' '), string_split(b.ngram, ' '))
    GROUP BY a.ngram, b.ngram, a.audience, b.audience
)
SELECT ngram,
       row_number() OVER (PARTITION BY ngram ORDER BY jaccard DESC, related_ngram)::INT
           AS related_rank,
       * EXCLUDE (ngram)
FROM pairs
QUALIFY related_rank <= 5
