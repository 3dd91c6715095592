-- Each item joined to the revision its vid points at.
SELECT DISTINCT n.vid, n.nid, n.type, r.body, r.teaser
FROM node n JOIN node_revisions r ON r.vid = n.vid
