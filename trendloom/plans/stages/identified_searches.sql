-- concat reads null as the empty string.
SELECT *, concat(user_id, '|', search_image_url, '|', text) AS search_id
FROM ${normalized_searches}
