SELECT text, position, ngram FROM ${text_phrases} WHERE n = 2
