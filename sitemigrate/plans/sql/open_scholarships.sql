-- Published scholarships still open on 2017-11-01.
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
w AS (SELECT post_id,
             max(meta_value) FILTER (WHERE meta_key = 'field_deadline_value') AS dl,
             max(meta_value) FILTER (WHERE meta_key = 'field_expire_value') AS ex,
             max(meta_value) FILTER (WHERE meta_key = 'field_value_value') AS value
      FROM meta GROUP BY post_id),
r AS (SELECT pst.id AS post_id, pst.post_title, CASE WHEN regexp_full_match(substr(w.dl, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(substr(w.dl, 1, 10), '%Y-%m-%d') AS DATE) END AS deadline, CASE WHEN regexp_full_match(substr(w.ex, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(substr(w.ex, 1, 10), '%Y-%m-%d') AS DATE) END AS expiry, w.value
      FROM pst LEFT JOIN w ON w.post_id = pst.id WHERE pst.post_status = 'publish')
SELECT post_id, post_title, deadline, value FROM r
WHERE (deadline IS NULL OR deadline >= DATE '2017-11-01')
  AND (expiry IS NULL OR expiry > DATE '2017-11-01')
