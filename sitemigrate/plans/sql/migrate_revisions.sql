-- Saved revisions of the posts, but for the one each post shows, numbered after the posts.
WITH p AS (SELECT nid, vid AS shown FROM node
           WHERE type = 'scholarship' AND vid IN (SELECT vid FROM node_revisions))
SELECT (SELECT max(nid) FROM p) + row_number() OVER (ORDER BY vid) AS id,
       nid AS post_parent, uid AS post_author, make_timestamp(timestamp * 1000000) AS post_date,
       replace(replace(body, '<p>&nbsp;</p>', ''), '<p class="italic">&nbsp;</p>', '') AS post_content,
       title AS post_title, teaser AS post_excerpt,
       CAST(nid AS VARCHAR) || '-revision-v1' AS post_name,
       make_timestamp(timestamp * 1000000) AS post_modified,
       'revision' AS post_type, 'inherit' AS post_status
FROM (SELECT DISTINCT * FROM node_revisions) r JOIN p USING (nid)
WHERE r.vid <> p.shown
