-- Per post: empty paragraphs removed and look-alikes left.
WITH p AS (SELECT nid AS id FROM node
           WHERE type = 'scholarship' AND vid IN (SELECT vid FROM node_revisions)),
b AS (SELECT n.nid AS post_id, r.body FROM node n
      JOIN (SELECT DISTINCT vid, body FROM node_revisions) r ON r.vid = n.vid
      WHERE n.type = 'scholarship'),
s1 AS (SELECT post_id, body, replace(body, '<p>&nbsp;</p>', '') AS a1 FROM b),
s2 AS (SELECT post_id, body, a1, replace(a1, '<p class="italic">&nbsp;</p>', '') AS a2 FROM s1),
c AS (SELECT post_id,
             CAST((length(body) - length(a1)) / 13 AS BIGINT) AS removed_plain,
             CAST((length(a1) - length(a2)) / 28 AS BIGINT) AS removed_italic,
             CAST(len(regexp_extract_all(a2, '(?i)<p>&nbsp;</p>|<p class="italic">&nbsp;</p>')) AS BIGINT)
               AS left_lookalikes
      FROM s2)
SELECT * FROM c WHERE removed_plain > 0 OR removed_italic > 0 OR left_lookalikes > 0
