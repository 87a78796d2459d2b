WITH runs AS (
    SELECT * REPLACE (2147483647 AS k) FROM ${midnight_runs}
), uncut AS (
    SELECT run.as_of::DATE AS as_of_date, * EXCLUDE (run, rank) FROM ${tables_of_runs}
), gains AS (
    SELECT as_of_date - 1 AS as_of_date, ngram, num_converting_users AS gain,
           row_number() OVER (PARTITION BY uncut.as_of_date ORDER BY gain DESC, ngram) AS ideal_rank
    FROM uncut
    WHERE gain > 0
), attainable AS (
    SELECT as_of_date, sum(gain) AS all_gain,
           sum(gain / log2(ideal_rank + 1)) FILTER (ideal_rank <= 100) AS ideal_gain
    FROM gains
    GROUP BY as_of_date
), lists AS (
    SELECT *, row_number() OVER (PARTITION BY as_of_date, ranked_by ORDER BY figure DESC, ngram)
                  AS place
    FROM (
        SELECT as_of_date, ngram,
               unnest(['engagement_score', 'num_search_query_events', 'num_converting_users'])
                   AS ranked_by,
               unnest([engagement_score, num_search_query_events, num_converting_users]) AS figure
        FROM uncut
        WHERE as_of_date <= '2024-01-30'
    )
    QUALIFY place <= 100
)
SELECT as_of_date, ranked_by, count(*) AS num_listed,
       count(*) FILTER (ideal_rank <= 100) AS num_hits,
       sum(coalesce(gain, 0)) / max(all_gain) AS gain_share,
       sum(coalesce(gain, 0) / log2(place + 1)) / max(ideal_gain) AS ndcg
FROM lists
LEFT JOIN gains USING (as_of_date, ngram)
LEFT JOIN attainable USING (as_of_date)
GROUP BY as_of_date, ranked_by
