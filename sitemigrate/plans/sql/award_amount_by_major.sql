-- Award amounts per major over published scholarships.
WITH p AS (SELECT nid AS id FROM node
           WHERE type = 'scholarship' AND vid IN (SELECT vid FROM node_revisions)),
cc AS (SELECT * FROM content_field_class WHERE nid IN (SELECT id FROM p)),
cl AS (SELECT cc.* FROM cc JOIN (SELECT nid, max(vid) AS vid FROM cc GROUP BY nid) m USING (nid, vid)
       WHERE field_class_value IS NOT NULL),
cmeta AS (SELECT DISTINCT nid AS post_id,
                 CASE TRY_CAST(trim(field_class_value) AS DOUBLE)
                      WHEN 1 THEN 'High School Senior' WHEN 2 THEN 'College Freshman'
                      WHEN 3 THEN 'College Sophomore' WHEN 4 THEN 'College Junior'
                      WHEN 5 THEN 'College Senior' WHEN 6 THEN 'Graduate Student' END AS label
          FROM cl),
cm AS (SELECT * FROM cmeta WHERE label IS NOT NULL),
ff AS (SELECT * FROM content_field_fields WHERE nid IN (SELECT id FROM p)),
fl AS (SELECT ff.* FROM ff JOIN (SELECT nid, max(vid) AS vid FROM ff GROUP BY nid) m USING (nid, vid)
       WHERE field_fields_value IS NOT NULL),
fx AS (SELECT nid, TRY_CAST(trim(field_fields_value) AS DOUBLE) AS x FROM fl),
fk AS (SELECT nid, CASE WHEN x = floor(x) AND x BETWEEN 1 AND 114 THEN CAST(x AS INTEGER) END AS code
       FROM fx),
mm AS (SELECT DISTINCT nid AS post_id,
              CASE WHEN code IS NULL THEN 'Others'
                   WHEN code = 18 THEN 'Major 16' WHEN code = 30 THEN 'Major 29'
                   WHEN code = 108 THEN 'Major 28'
                   ELSE 'Major ' || CAST(code AS VARCHAR) END AS label
       FROM fk),
dm AS (SELECT DISTINCT sid AS post_id,
              CASE rtrim(lower(word), ' ') WHEN 'undergraduate' THEN 'Undergraduate'
                   WHEN 'graduate' THEN 'Graduate' WHEN 'professional' THEN 'Professional' END
              AS degree
       FROM search_index WHERE type = 'field_15' AND sid IN (SELECT id FROM p)),
src AS (SELECT tid AS term_id, coalesce(name, '') AS name, coalesce(description, '') AS description,
               'category' AS taxonomy
        FROM term_data
        WHERE tid IN (SELECT tid FROM term_hierarchy) AND tid IN (SELECT tid FROM term_node)),
newt AS (SELECT 0 AS grp, pos, name FROM (VALUES (0, 'Undergraduate'), (1, 'Graduate'),
                                                 (2, 'Professional')) v(pos, name)
         UNION ALL SELECT 1, NULL, label FROM (SELECT DISTINCT label FROM cm)
         UNION ALL SELECT 2, NULL, label FROM (SELECT DISTINCT label FROM mm)),
newn AS (SELECT (SELECT coalesce(max(term_id), 0) FROM src)
                + row_number() OVER (ORDER BY grp, pos, name) AS term_id,
                name, '' AS description,
                CASE grp WHEN 0 THEN 'degree' WHEN 1 THEN 'class' ELSE 'major' END AS taxonomy
         FROM newt),
terms AS (SELECT term_id, name, description, taxonomy FROM src
          UNION ALL SELECT term_id, name, description, taxonomy FROM newn),
sa AS (SELECT *, lower(name) AS s FROM terms),
sb AS (SELECT *, strpos(s, '(') AS lp, strpos(reverse(s), ')') AS rp FROM sa),
sc AS (SELECT *, CASE WHEN rp > 0 THEN length(s) - rp + 1 ELSE 0 END AS q FROM sb),
sd AS (SELECT *, CASE WHEN lp > 0 AND q > lp THEN substr(s, 1, lp - 1) || substr(s, q + 1)
                      WHEN lp > 0 AND rp = 0 THEN substr(s, 1, lp - 1)
                      ELSE s END AS cut FROM sc),
slugged AS (SELECT term_id, name, description, taxonomy,
                   replace(replace(replace(trim(cut, ' '), ',', ' and'), '&', 'and'), ' ', '_') AS slug
            FROM sd),
tax AS (SELECT row_number() OVER (ORDER BY term_id) AS term_taxonomy_id, * FROM slugged),
par AS (SELECT tid, min(parent) AS parent FROM term_hierarchy GROUP BY tid),
links AS (
  SELECT tn.nid AS object_id, t.term_taxonomy_id, t.taxonomy
    FROM term_node tn JOIN tax t ON t.term_id = tn.tid AND t.taxonomy = 'category'
    WHERE tn.nid IN (SELECT id FROM p)
  UNION SELECT d.post_id, t.term_taxonomy_id, t.taxonomy
    FROM dm d JOIN tax t ON t.taxonomy = 'degree' AND t.name = d.degree
  UNION SELECT c.post_id, t.term_taxonomy_id, t.taxonomy
    FROM cm c JOIN tax t ON t.taxonomy = 'class' AND t.name = c.label
  UNION SELECT m.post_id, t.term_taxonomy_id, t.taxonomy
    FROM mm m JOIN tax t ON t.taxonomy = 'major' AND t.name = m.label),
pst AS (SELECT nid AS id, CASE WHEN status = 1 THEN 'publish' ELSE 'private' END AS post_status,
                make_timestamp(created * 1000000) AS post_date, title AS post_title
         FROM node WHERE nid IN (SELECT id FROM p)),
meta AS (
WITH mp AS (SELECT nid AS id FROM node
           WHERE type = 'scholarship' AND vid IN (SELECT vid FROM node_revisions)),
mc AS (SELECT DISTINCT * FROM content_type_scholarship WHERE nid IN (SELECT id FROM mp)),
ml AS (SELECT mc.* FROM mc JOIN (SELECT nid, max(vid) AS vid FROM mc GROUP BY nid) m USING (nid, vid))
SELECT nid AS post_id, 'field_need_value' AS meta_key, field_need_value AS meta_value FROM ml
UNION ALL SELECT nid, 'field_uf_value', field_uf_value FROM ml
UNION ALL SELECT nid, 'field_gpa_value', field_gpa_value FROM ml WHERE field_gpa_value IS NOT NULL
UNION ALL SELECT nid, 'field_deadline_value', substr(field_deadline_value, 1, 10) FROM ml
          WHERE field_deadline_value IS NOT NULL
UNION ALL SELECT nid, 'field_value_value', field_value_value FROM ml WHERE field_value_value IS NOT NULL
UNION ALL SELECT nid, 'field_expire_value', field_expire_value FROM ml WHERE field_expire_value IS NOT NULL
),
ln AS (SELECT l.object_id, l.taxonomy, t.name FROM links l JOIN tax t USING (term_taxonomy_id)),
am AS (SELECT post_id, CASE WHEN regexp_full_match(trim(meta_value), '[0-9]+(\.[0-9]+)?') THEN CAST(trim(meta_value) AS DOUBLE) END AS amount FROM meta WHERE meta_key = 'field_value_value'),
mj AS (SELECT DISTINCT object_id, name AS major FROM ln
       WHERE taxonomy = 'major' AND object_id IN (SELECT id FROM pst WHERE post_status = 'publish'))
SELECT major, count(DISTINCT object_id) AS posts, count(amount) AS with_amount,
       sum(amount) AS total_amount, avg(amount) AS avg_amount, min(amount) AS min_amount,
       max(amount) AS max_amount
FROM mj LEFT JOIN am ON am.post_id = mj.object_id GROUP BY major
