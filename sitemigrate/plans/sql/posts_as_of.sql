-- Each scholarship item as it stood at 2010-01-01 00:00 UTC.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY nid ORDER BY timestamp DESC, vid DESC) AS rn
  FROM node_revisions WHERE timestamp <= 1262304000)
SELECT nid, vid, title, teaser, make_timestamp(timestamp * 1000000) AS saved
FROM r WHERE rn = 1 AND nid IN (SELECT nid FROM node WHERE type = 'scholarship')
