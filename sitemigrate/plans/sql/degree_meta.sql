-- Degree words of posts from the index's degree field, with the degree each matches.
WITH p AS (SELECT nid AS id FROM node
           WHERE type = 'scholarship' AND vid IN (SELECT vid FROM node_revisions)),
w AS (SELECT DISTINCT sid AS post_id, word AS meta_value FROM search_index
      WHERE type = 'field_15' AND sid IN (SELECT id FROM p))
SELECT post_id, 'field_degrees_value' AS meta_key, meta_value,
       CASE rtrim(lower(meta_value), ' ') WHEN 'undergraduate' THEN 'Undergraduate'
            WHEN 'graduate' THEN 'Graduate' WHEN 'professional' THEN 'Professional' END AS degree
FROM w
