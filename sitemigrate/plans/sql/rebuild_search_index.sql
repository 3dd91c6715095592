-- Every word of every post's title and body, with its hits and its weight among all posts.
WITH p AS (SELECT n.nid AS post_id, n.title || ' ' ||
                  replace(replace(r.body, '<p>&nbsp;</p>', ''), '<p class="italic">&nbsp;</p>', '') AS t
           FROM node n JOIN (SELECT DISTINCT vid, body FROM node_revisions) r USING (vid)
           WHERE n.type = 'scholarship'),
w AS (SELECT post_id, unnest(regexp_extract_all(lower(regexp_replace(
             regexp_replace(t, '<[^>]*>', ' ', 'g'), '&[A-Za-z0-9#]+;', ' ', 'g')),
             '[\p{L}\p{M}\p{Nd}]+')) AS word FROM p),
h AS (SELECT word, post_id, count(*) AS hits FROM w
      WHERE regexp_matches(word, '[\p{L}\p{Nd}]') GROUP BY ALL)
SELECT word, post_id, hits,
       hits * ln((SELECT count(*) FROM p) / count(*) OVER (PARTITION BY word)) AS score
FROM h
