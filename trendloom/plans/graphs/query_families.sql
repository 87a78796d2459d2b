-- Every text keeps taking the smallest label among the texts that share an item with it.
WITH RECURSIVE links AS (
    SELECT text, item_id FROM ${converted_searches} GROUP BY ALL HAVING count(DISTINCT user_id) >= 2
), labels(text, family) USING KEY (text) AS (
    SELECT DISTINCT text, text FROM links
    UNION ALL
    SELECT b.text, min(changed.family)
    FROM labels AS changed
    JOIN links AS a ON a.text = changed.text
    JOIN links AS b ON b.item_id = a.item_id
    JOIN recurring.labels AS held ON held.text = b.text
    WHERE changed.family < held.family
    GROUP BY b.text
), sizes AS (
    SELECT family, count(DISTINCT text) AS num_texts, count(DISTINCT item_id) AS num_items
    FROM labels JOIN links USING (text)
    GROUP BY family
)
SELECT * FROM labels JOIN sizes USING (family)
