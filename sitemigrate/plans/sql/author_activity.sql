-- Per author: items, scholarships, published, revisions and activity span.
WITH n AS (
  SELECT uid, count(*) AS nodes, count(*) FILTER (WHERE type = 'scholarship') AS scholarships,
         count(*) FILTER (WHERE status = 1) AS published, min(created) AS c0, max(created) AS c1
  FROM node GROUP BY uid),
r AS (SELECT uid, count(DISTINCT vid) AS revisions, min(timestamp) AS t0, max(timestamp) AS t1
      FROM node_revisions GROUP BY uid)
SELECT coalesce(n.uid, r.uid) AS uid, coalesce(nodes, 0) AS nodes, coalesce(scholarships, 0) AS scholarships,
       coalesce(published, 0) AS published, coalesce(revisions, 0) AS revisions,
       make_timestamp(least(c0, t0) * 1000000) AS first_activity,
       make_timestamp(greatest(c1, t1) * 1000000) AS last_activity
FROM n FULL JOIN r ON n.uid = r.uid
