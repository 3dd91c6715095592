-- Revisions per UTC month and content type.
WITH r AS (SELECT DISTINCT vid, nid, uid, timestamp FROM node_revisions)
SELECT strftime(make_timestamp(r.timestamp * 1000000), '%Y-%m') AS month, n.type,
       count(*) AS revisions, count(DISTINCT r.nid) AS items, count(DISTINCT r.uid) AS editors
FROM r JOIN node n ON n.nid = r.nid GROUP BY 1, 2
