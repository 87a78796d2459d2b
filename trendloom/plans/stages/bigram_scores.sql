SELECT * EXCLUDE (n, rank) FROM ${ngram_stats} WHERE n = 2
