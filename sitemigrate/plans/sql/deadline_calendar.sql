-- Deadlines per month.
WITH p AS (SELECT nid AS id FROM node
           WHERE type = 'scholarship' AND vid IN (SELECT vid FROM node_revisions)),
pst AS (SELECT nid AS id, CASE WHEN status = 1 THEN 'publish' ELSE 'private' END AS post_status,
                make_timestamp(created * 1000000) AS post_date, title AS post_title
         FROM node WHERE nid IN (SELECT id FROM p)),
meta AS (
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
),
d AS (SELECT post_id, CASE WHEN regexp_full_match(substr(meta_value, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(substr(meta_value, 1, 10), '%Y-%m-%d') AS DATE) END AS d FROM meta WHERE meta_key = 'field_deadline_value')
SELECT strftime(d.d, '%Y-%m') AS month, count(DISTINCT d.post_id) AS posts,
       count(DISTINCT d.post_id) FILTER (WHERE pst.post_status = 'publish') AS published
FROM d JOIN pst ON pst.id = d.post_id WHERE d.d IS NOT NULL GROUP BY 1
