-- Post names shared by several posts.
WITH posts AS (
WITH pn AS (SELECT * FROM node WHERE type = 'scholarship'),
pr AS (SELECT DISTINCT vid, body, teaser FROM node_revisions),
pa AS (SELECT src, min(dst) AS dst FROM url_alias GROUP BY src),
pj AS (
  SELECT pn.*, pr.body, pr.teaser,
         CASE WHEN substr(pa.dst, 11, 1) = '/' THEN substr(pa.dst, 12) ELSE pa.dst END AS d
  FROM pn JOIN pr ON pr.vid = pn.vid
  LEFT JOIN pa ON pa.src = 'node/' || CAST(pn.nid AS VARCHAR))
SELECT nid AS id, uid AS post_author,
       make_timestamp(created * 1000000) AS post_date,
       replace(replace(body, '<p>&nbsp;</p>', ''), '<p class="italic">&nbsp;</p>', '') AS post_content,
       title AS post_title, teaser AS post_excerpt,
       coalesce(regexp_extract(d, '[^/]*$', 0), '') AS post_name,
       make_timestamp(changed * 1000000) AS post_modified,
       'post' AS post_type,
       CASE WHEN status = 1 THEN 'publish' ELSE 'private' END AS post_status
FROM pj
)
SELECT post_name, count(*) AS posts, list_sort(list(id)) AS post_ids
FROM posts GROUP BY post_name HAVING count(*) >= 2
