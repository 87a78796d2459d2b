SELECT DISTINCT text, ngram FROM ${text_bigrams}
