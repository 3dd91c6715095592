-- Posts: scholarship items with an existing shown revision, smallest alias, cleaned body.
WITH n AS (SELECT * FROM node WHERE type = 'scholarship'),
r AS (SELECT DISTINCT vid, body, teaser FROM node_revisions),
a AS (SELECT src, min(dst) AS dst FROM url_alias GROUP BY src),
j AS (
  SELECT n.*, r.body, r.teaser,
         CASE WHEN substr(a.dst, 11, 1) = '/' THEN substr(a.dst, 12) ELSE a.dst END AS d
  FROM n JOIN r ON r.vid = n.vid
  LEFT JOIN a ON a.src = 'node/' || CAST(n.nid AS VARCHAR))
SELECT nid AS id, uid AS post_author,
       make_timestamp(created * 1000000) AS post_date,
       replace(replace(body, '<p>&nbsp;</p>', ''), '<p class="italic">&nbsp;</p>', '') AS post_content,
       title AS post_title, teaser AS post_excerpt,
       coalesce(regexp_extract(d, '[^/]*$', 0), '') AS post_name,
       make_timestamp(changed * 1000000) AS post_modified,
       'post' AS post_type,
       CASE WHEN status = 1 THEN 'publish' ELSE 'private' END AS post_status
FROM j
