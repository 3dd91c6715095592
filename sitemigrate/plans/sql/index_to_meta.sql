-- Degree words of the search index staged as meta rows.
SELECT sid AS post_id, 'field_degrees_value' AS meta_key, word AS meta_value
FROM search_index WHERE type = 'field_15'
