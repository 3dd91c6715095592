-- Decoded majors of each post's latest major-field revision, with the synthetic test list.
WITH p AS (SELECT nid AS id FROM node
           WHERE type = 'scholarship' AND vid IN (SELECT vid FROM node_revisions)),
c AS (SELECT * FROM content_field_fields WHERE nid IN (SELECT id FROM p)),
l AS (SELECT c.* FROM c JOIN (SELECT nid, max(vid) AS vid FROM c GROUP BY nid) m USING (nid, vid)),
d AS (SELECT nid, TRY_CAST(trim(field_fields_value) AS DOUBLE) AS x FROM l
      WHERE field_fields_value IS NOT NULL),
k AS (SELECT nid, CASE WHEN x = floor(x) AND x BETWEEN 1 AND 114 THEN CAST(x AS INTEGER) END AS code
      FROM d)
SELECT DISTINCT nid AS post_id,
       CASE WHEN code IS NULL THEN 'Others'
            WHEN code = 18 THEN 'Major 16' WHEN code = 30 THEN 'Major 29'
            WHEN code = 108 THEN 'Major 28'
            ELSE 'Major ' || CAST(code AS VARCHAR) END AS label
FROM k
