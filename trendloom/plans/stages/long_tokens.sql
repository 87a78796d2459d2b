SELECT text, coalesce(array_to_string([w FOR w IN words IF length(w) > 2], ' '), '') AS tokens
FROM ${text_words}
