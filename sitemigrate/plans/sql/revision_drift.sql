-- Posts whose field rows are newer than the shown revision.
WITH p AS (SELECT nid AS id FROM node
           WHERE type = 'scholarship' AND vid IN (SELECT vid FROM node_revisions)),
s AS (SELECT nid, vid AS shown_vid FROM node WHERE nid IN (SELECT id FROM p)),
a AS (SELECT nid, max(vid) AS v FROM content_field_class GROUP BY nid),
b AS (SELECT nid, max(vid) AS v FROM content_field_fields GROUP BY nid),
c AS (SELECT nid, max(vid) AS v FROM content_type_scholarship GROUP BY nid),
j AS (SELECT s.nid, s.shown_vid, a.v AS va, b.v AS vb, c.v AS vc FROM s
      LEFT JOIN a USING (nid) LEFT JOIN b USING (nid) LEFT JOIN c USING (nid)),
k AS (SELECT nid AS post_id, shown_vid, greatest(va, vb, vc) AS field_vid,
             list_filter([CASE WHEN va > shown_vid THEN 'content_field_class' END,
                          CASE WHEN vb > shown_vid THEN 'content_field_fields' END,
                          CASE WHEN vc > shown_vid THEN 'content_type_scholarship' END],
                         lambda x: x IS NOT NULL) AS tables
      FROM j)
SELECT * FROM k WHERE len(tables) > 0
