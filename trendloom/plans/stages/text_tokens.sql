SELECT text, coalesce(array_to_string(words, ' '), '') AS tokens FROM ${text_words}
