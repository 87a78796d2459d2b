SELECT * REPLACE (lower(trim(text, ${white_space})) AS text) FROM ${non_blank_searches}
