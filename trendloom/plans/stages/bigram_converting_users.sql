SELECT ngram, num_converting_users FROM ${bigram_scores}
