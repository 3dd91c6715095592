-- Items left behind, with the reason.
WITH p AS (SELECT nid AS id FROM node
           WHERE type = 'scholarship' AND vid IN (SELECT vid FROM node_revisions))
SELECT nid, type, title,
       CASE WHEN type = 'scholarship' THEN 'missing_revision' ELSE 'type' END AS reason
FROM node WHERE nid NOT IN (SELECT id FROM p)
