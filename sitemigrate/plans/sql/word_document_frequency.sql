-- Items and rows per search word and type.
SELECT word, type, count(DISTINCT sid) AS items, count(*) AS rows
FROM search_index GROUP BY word, type
