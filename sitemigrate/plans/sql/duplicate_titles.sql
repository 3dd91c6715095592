-- Scholarship items with equal normalised titles.
WITH k AS (
  SELECT nid, trim(regexp_replace(lower(title), '[ \t\n\x0B\f\r\x{00A0}\x{2007}\x{202F}]+', ' ', 'g')) AS title_key
  FROM node WHERE type = 'scholarship')
SELECT title_key, count(*) AS items, list_sort(list(nid)) AS nids
FROM k GROUP BY title_key HAVING count(*) >= 2
