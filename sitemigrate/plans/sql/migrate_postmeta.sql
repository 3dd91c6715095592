-- Scalar meta of each post's latest scholarship-field row.
WITH p AS (SELECT nid AS id FROM node
           WHERE type = 'scholarship' AND vid IN (SELECT vid FROM node_revisions)),
c AS (SELECT DISTINCT * FROM content_type_scholarship WHERE nid IN (SELECT id FROM p)),
l AS (SELECT c.* FROM c JOIN (SELECT nid, max(vid) AS vid FROM c GROUP BY nid) m USING (nid, vid))
SELECT nid AS post_id, 'field_need_value' AS meta_key, field_need_value AS meta_value FROM l
UNION ALL SELECT nid, 'field_uf_value', field_uf_value FROM l
UNION ALL SELECT nid, 'field_gpa_value', field_gpa_value FROM l WHERE field_gpa_value IS NOT NULL
UNION ALL SELECT nid, 'field_deadline_value', substr(field_deadline_value, 1, 10) FROM l
          WHERE field_deadline_value IS NOT NULL
UNION ALL SELECT nid, 'field_value_value', field_value_value FROM l WHERE field_value_value IS NOT NULL
UNION ALL SELECT nid, 'field_expire_value', field_expire_value FROM l WHERE field_expire_value IS NOT NULL
