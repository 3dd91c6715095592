-- Per source term: parent row, items and posts tagged, migrated.
WITH p AS (SELECT nid AS id FROM node
           WHERE type = 'scholarship' AND vid IN (SELECT vid FROM node_revisions)),
tn AS (SELECT DISTINCT nid, tid FROM term_node),
s AS (SELECT d.tid, d.name, d.tid IN (SELECT tid FROM term_hierarchy) AS has_parent_row,
             (SELECT count(*) FROM tn WHERE tn.tid = d.tid) AS items,
             (SELECT count(*) FROM tn WHERE tn.tid = d.tid AND tn.nid IN (SELECT id FROM p)) AS posts
      FROM term_data d)
SELECT tid, name, has_parent_row, items, posts, has_parent_row AND items > 0 AS migrated FROM s
