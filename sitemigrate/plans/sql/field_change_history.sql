-- Changes of each scalar field of each post across revisions.
WITH p AS (SELECT nid AS id FROM node
           WHERE type = 'scholarship' AND vid IN (SELECT vid FROM node_revisions)),
r AS (SELECT DISTINCT * FROM content_type_scholarship WHERE nid IN (SELECT id FROM p)),
long AS (SELECT nid, vid, 'field_need_value' AS field, field_need_value AS value FROM r
  UNION ALL SELECT nid, vid, 'field_uf_value' AS field, field_uf_value AS value FROM r
  UNION ALL SELECT nid, vid, 'field_gpa_value' AS field, field_gpa_value AS value FROM r
  UNION ALL SELECT nid, vid, 'field_deadline_value' AS field, field_deadline_value AS value FROM r
  UNION ALL SELECT nid, vid, 'field_value_value' AS field, field_value_value AS value FROM r
  UNION ALL SELECT nid, vid, 'field_expire_value' AS field, field_expire_value AS value FROM r),
lagged AS (SELECT *, lag(value) OVER w AS prev, row_number() OVER w AS rn FROM long
           WINDOW w AS (PARTITION BY nid, field ORDER BY vid)),
g AS (SELECT nid AS post_id, field,
             CAST(sum(CASE WHEN rn > 1 AND value IS DISTINCT FROM prev THEN 1 ELSE 0 END) AS BIGINT) AS changes,
             arg_min_null(value, vid) AS first_value, arg_max_null(value, vid) AS last_value
      FROM lagged GROUP BY nid, field)
SELECT * FROM g WHERE changes > 0
