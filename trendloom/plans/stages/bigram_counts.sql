SELECT * EXCLUDE (num_converting_users, engagement_score) FROM ${bigram_scores}
