WITH occurrences AS (
    SELECT *, unnest([1, 3, 5]) AS save_weight
    FROM ${search_identities}
    JOIN ${text_bigrams} USING (text)
), weights AS (
    SELECT save_weight, image_weight, ngram,
           sum((num_click_out_events + save_weight * num_save_events)
               * pow(image_weight, is_image_area::INT)) AS weight
    FROM (SELECT *, unnest([1, 2, 3]) AS image_weight FROM occurrences)
    GROUP BY ALL
), scored AS (
    SELECT save_weight, image_weight, ngram, weight * num_converting_users AS engagement_score,
           rank AS default_rank
    FROM weights
    JOIN ${ngram_stats} USING (ngram)
)
SELECT save_weight, image_weight,
       row_number() OVER (
           PARTITION BY save_weight, image_weight ORDER BY engagement_score DESC, ngram
       )::INT AS rank,
       ngram, engagement_score, default_rank
FROM scored
QUALIFY rank <= 100
