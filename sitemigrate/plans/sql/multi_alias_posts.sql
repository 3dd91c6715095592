-- Posts with more than one alias.
WITH p AS (SELECT nid AS id FROM node
           WHERE type = 'scholarship' AND vid IN (SELECT vid FROM node_revisions)),
a AS (SELECT p.id, u.dst FROM p JOIN url_alias u ON u.src = 'node/' || CAST(p.id AS VARCHAR)),
g AS (SELECT id, count(*) AS aliases, list_sort(list(dst)) AS ds FROM a GROUP BY id HAVING count(*) >= 2)
SELECT id AS post_id, aliases, ds[1] AS chosen, ds[2:] AS others FROM g
