SELECT * EXCLUDE (n, rank), rank::INT AS rank FROM ${ngram_stats} WHERE n = 2 AND rank <= 100
