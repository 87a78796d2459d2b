WITH present AS ${ranked_nightly_trends},
longer_list AS (FROM excluded_user_ids UNION SELECT user_id FROM ${suspect_users}),
stricter AS (WITH excluded_user_ids AS (FROM longer_list) FROM ${ranked_nightly_trends})
SELECT ngram, present.rank, present.engagement_score, stricter.rank AS rank_without_suspects,
       stricter.engagement_score AS score_without_suspects
FROM present
FULL JOIN stricter USING (ngram)
