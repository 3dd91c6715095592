-- Search for 'nursing award': published posts with every word, by score.
WITH p AS (SELECT nid AS id FROM node
           WHERE type = 'scholarship' AND vid IN (SELECT vid FROM node_revisions)),
pst AS (SELECT nid AS id, CASE WHEN status = 1 THEN 'publish' ELSE 'private' END AS post_status,
                make_timestamp(created * 1000000) AS post_date, title AS post_title
         FROM node WHERE nid IN (SELECT id FROM p)),
h AS (SELECT sid, lower(word) AS w, max(score) AS best FROM search_index
      WHERE type = 'node' AND lower(word) IN ('nursing', 'award') GROUP BY 1, 2),
m AS (SELECT sid, sum(best) AS score FROM h GROUP BY sid HAVING count(*) = 2),
r AS (SELECT m.sid AS post_id, pst.post_title, m.score,
             row_number() OVER (ORDER BY m.score DESC, m.sid) AS rank
      FROM m JOIN pst ON pst.id = m.sid WHERE pst.post_status = 'publish')
SELECT CAST(rank AS INTEGER) AS rank, post_id, post_title, score FROM r WHERE rank <= 20
