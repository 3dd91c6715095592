-- Posts whose latest majors hold two codes with one label.
WITH p AS (SELECT nid AS id FROM node
           WHERE type = 'scholarship' AND vid IN (SELECT vid FROM node_revisions)),
rows AS (SELECT DISTINCT nid, vid, delta, 'major' AS field, field_fields_value AS value FROM (
    SELECT t.* FROM (SELECT * FROM content_field_fields WHERE nid IN (SELECT id FROM p)) t
    JOIN (SELECT nid, max(vid) AS vid FROM content_field_fields WHERE nid IN (SELECT id FROM p) GROUP BY nid) m
    USING (nid, vid))),
x AS (SELECT nid, TRY_CAST(trim(value) AS DOUBLE) AS d FROM rows WHERE value IS NOT NULL),
k AS (SELECT nid, CAST(d AS INTEGER) AS code FROM x WHERE d = floor(d) AND d BETWEEN 1 AND 114),
l AS (SELECT nid, code, CASE WHEN code = 18 THEN 'Major 16' WHEN code = 30 THEN 'Major 29'
                             WHEN code = 108 THEN 'Major 28' ELSE 'Major ' || CAST(code AS VARCHAR) END AS label
      FROM k)
SELECT nid AS post_id, label, list_sort(list(DISTINCT code)) AS codes
FROM l GROUP BY nid, label HAVING count(DISTINCT code) >= 2
