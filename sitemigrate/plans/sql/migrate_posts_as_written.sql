-- Posts as the legacy script writes them: every alias fans out, repeats removed before clean-up.
WITH n AS (SELECT * FROM node WHERE type = 'scholarship'),
a AS (SELECT src, dst FROM url_alias),
staged AS (
  SELECT DISTINCT n.nid AS id, n.uid AS post_author,
         make_timestamp(n.created * 1000000) AS post_date, r.body AS post_content,
         n.title AS post_title, r.teaser AS post_excerpt,
         CASE WHEN substr(a.dst, 11, 1) = '/' THEN substr(a.dst, 12) ELSE a.dst END AS post_name,
         make_timestamp(n.changed * 1000000) AS post_modified,
         CASE WHEN n.status = 1 THEN 'publish' ELSE 'private' END AS post_status
  FROM n JOIN node_revisions r ON r.vid = n.vid
  LEFT JOIN a ON a.src = 'node/' || CAST(n.nid AS VARCHAR))
SELECT id, post_author, post_date,
       replace(replace(post_content, '<p>&nbsp;</p>', ''), '<p class="italic">&nbsp;</p>', '') AS post_content,
       post_title, post_excerpt,
       CASE WHEN post_name IS NULL THEN ''
            WHEN strpos(post_name, '/') > 0 THEN regexp_extract(post_name, '[^/]*$', 0)
            ELSE '' END AS post_name,
       post_modified, 'post' AS post_type, post_status
FROM staged
