SELECT text,
       coalesce(array_to_string([w FOR w IN words IF w NOT IN ${stop_words}], ' '), '') AS tokens
FROM ${text_words}
