-- Class and major values matching no code in posts' latest rows.
WITH p AS (SELECT nid AS id FROM node
           WHERE type = 'scholarship' AND vid IN (SELECT vid FROM node_revisions)),
rows AS (SELECT DISTINCT nid, vid, delta, 'class' AS field, field_class_value AS value FROM (
    SELECT t.* FROM (SELECT * FROM content_field_class WHERE nid IN (SELECT id FROM p)) t
    JOIN (SELECT nid, max(vid) AS vid FROM content_field_class WHERE nid IN (SELECT id FROM p) GROUP BY nid) m
    USING (nid, vid))
  UNION ALL SELECT DISTINCT nid, vid, delta, 'major' AS field, field_fields_value AS value FROM (
    SELECT t.* FROM (SELECT * FROM content_field_fields WHERE nid IN (SELECT id FROM p)) t
    JOIN (SELECT nid, max(vid) AS vid FROM content_field_fields WHERE nid IN (SELECT id FROM p) GROUP BY nid) m
    USING (nid, vid))),
x AS (SELECT *, TRY_CAST(trim(value) AS DOUBLE) AS d,
             CASE field WHEN 'class' THEN 6 ELSE 114 END AS n FROM rows WHERE value IS NOT NULL)
SELECT field, value, count(DISTINCT CAST(vid AS VARCHAR) || '/' || CAST(delta AS VARCHAR)) AS rows,
       count(DISTINCT nid) AS posts
FROM x WHERE NOT coalesce(d = floor(d) AND d >= 1 AND d <= n, false)
GROUP BY field, value
