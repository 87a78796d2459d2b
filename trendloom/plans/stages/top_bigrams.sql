SELECT * EXCLUDE (rank) FROM ${ranked_bigrams}
