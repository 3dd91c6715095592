-- Decoded class standings of each post's latest class-field revision.
WITH p AS (SELECT nid AS id FROM node
           WHERE type = 'scholarship' AND vid IN (SELECT vid FROM node_revisions)),
c AS (SELECT * FROM content_field_class WHERE nid IN (SELECT id FROM p)),
l AS (SELECT c.* FROM c JOIN (SELECT nid, max(vid) AS vid FROM c GROUP BY nid) m USING (nid, vid)),
d AS (SELECT nid, TRY_CAST(trim(field_class_value) AS DOUBLE) AS x FROM l
      WHERE field_class_value IS NOT NULL),
lab AS (SELECT nid, CASE x WHEN 1 THEN 'High School Senior' WHEN 2 THEN 'College Freshman'
                           WHEN 3 THEN 'College Sophomore' WHEN 4 THEN 'College Junior'
                           WHEN 5 THEN 'College Senior' WHEN 6 THEN 'Graduate Student' END AS label
        FROM d)
SELECT DISTINCT nid AS post_id, label FROM lab WHERE label IS NOT NULL
