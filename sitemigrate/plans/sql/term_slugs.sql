-- Slug of every source term: lower-case, parenthetical removed, trimmed, words joined.
WITH a AS (SELECT tid, name, lower(coalesce(name, '')) AS s FROM term_data),
b AS (SELECT *, strpos(s, '(') AS p, strpos(reverse(s), ')') AS rp FROM a),
c AS (SELECT *, CASE WHEN rp > 0 THEN length(s) - rp + 1 ELSE 0 END AS q FROM b),
d AS (SELECT tid, name,
             CASE WHEN p > 0 AND q > p THEN substr(s, 1, p - 1) || substr(s, q + 1)
                  WHEN p > 0 AND rp = 0 THEN substr(s, 1, p - 1)
                  ELSE s END AS cut
      FROM c)
SELECT tid, name,
       replace(replace(replace(trim(cut, ' '), ',', ' and'), '&', 'and'), ' ', '_') AS slug
FROM d
