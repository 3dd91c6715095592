-- Profile of migrated meta values per key.
WITH meta AS (
WITH mp AS (SELECT nid AS id FROM node
           WHERE type = 'scholarship' AND vid IN (SELECT vid FROM node_revisions)),
mc AS (SELECT DISTINCT * FROM content_type_scholarship WHERE nid IN (SELECT id FROM mp)),
ml AS (SELECT mc.* FROM mc JOIN (SELECT nid, max(vid) AS vid FROM mc GROUP BY nid) m USING (nid, vid))
SELECT nid AS post_id, 'field_need_value' AS meta_key, field_need_value AS meta_value FROM ml
UNION ALL SELECT nid, 'field_uf_value', field_uf_value FROM ml
UNION ALL SELECT nid, 'field_gpa_value', field_gpa_value FROM ml WHERE field_gpa_value IS NOT NULL
UNION ALL SELECT nid, 'field_deadline_value', substr(field_deadline_value, 1, 10) FROM ml
          WHERE field_deadline_value IS NOT NULL
UNION ALL SELECT nid, 'field_value_value', field_value_value FROM ml WHERE field_value_value IS NOT NULL
UNION ALL SELECT nid, 'field_expire_value', field_expire_value FROM ml WHERE field_expire_value IS NOT NULL
)
SELECT meta_key, count(*) AS rows, count(*) FILTER (WHERE meta_value IS NULL) AS null_values,
       count(DISTINCT meta_value) AS distinct_values,
       count(*) FILTER (WHERE regexp_full_match(trim(meta_value), '[+-]?[0-9]+(\.[0-9]+)?')) AS numeric_values,
       count(*) FILTER (WHERE CASE WHEN regexp_full_match(substr(meta_value, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(substr(meta_value, 1, 10), '%Y-%m-%d') AS DATE) END IS NOT NULL) AS date_values
FROM meta GROUP BY meta_key
