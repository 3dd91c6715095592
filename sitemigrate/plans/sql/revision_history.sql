-- Per scholarship item: revisions, current and newer drafts.
WITH n AS (SELECT nid, vid AS current_vid FROM node WHERE type = 'scholarship'),
r AS (SELECT DISTINCT nid, vid, timestamp FROM node_revisions),
g AS (SELECT n.nid, count(DISTINCT r.vid) AS revisions, min(r.vid) AS first_vid, max(r.vid) AS last_vid,
             count(DISTINCT r.vid) FILTER (WHERE r.vid > n.current_vid) AS newer_drafts,
             min(r.timestamp) AS t0, max(r.timestamp) AS t1
      FROM n LEFT JOIN r ON r.nid = n.nid GROUP BY n.nid)
SELECT n.nid, g.revisions, g.first_vid, g.last_vid, n.current_vid,
       n.current_vid IN (SELECT vid FROM node_revisions) AS current_exists, g.newer_drafts,
       make_timestamp(g.t0 * 1000000) AS first_saved, make_timestamp(g.t1 * 1000000) AS last_saved
FROM n JOIN g USING (nid)
