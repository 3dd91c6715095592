-- Post-term links as the legacy script leaves them: one link at most moves to each wanted id.
WITH lc AS (SELECT c.nid, field_class_value AS v, TRY_CAST(trim(field_class_value) AS DOUBLE) AS d
            FROM content_field_class c JOIN (SELECT nid, max(vid) AS vid FROM content_field_class
                                             GROUP BY nid) m USING (nid, vid)
            WHERE field_class_value IS NOT NULL),
lf AS (SELECT c.nid, field_fields_value AS v, TRY_CAST(trim(field_fields_value) AS DOUBLE) AS d
       FROM content_field_fields c JOIN (SELECT nid, max(vid) AS vid FROM content_field_fields
                                         GROUP BY nid) m USING (nid, vid)
       WHERE field_fields_value IS NOT NULL),
cm AS (SELECT nid, CASE WHEN d = floor(d) AND d BETWEEN 1 AND 6 THEN
                   replace(v, CAST(CAST(d AS INTEGER) AS VARCHAR),
                           ['High School Senior', 'College Freshman', 'College Sophomore',
                            'College Junior', 'College Senior', 'Graduate Student'][CAST(d AS INTEGER)])
              END AS value FROM lc),
mm AS (SELECT nid, CASE WHEN d = floor(d) AND d BETWEEN 1 AND 114 THEN
                   replace(v, CAST(CAST(d AS INTEGER) AS VARCHAR), 'Major ' ||
                           CAST(CASE d WHEN 18 THEN 16 WHEN 30 THEN 29 WHEN 108 THEN 28
                                ELSE CAST(d AS INTEGER) END AS VARCHAR))
              ELSE v END AS value FROM lf),
src AS (SELECT DISTINCT tid AS term_id, coalesce(name, '') AS name, lower(coalesce(name, '')) AS s
        FROM term_data WHERE tid IN (SELECT tid FROM term_hierarchy) AND tid IN (SELECT tid FROM term_node)),
cut AS (SELECT *, strpos(s, '(') AS p,
               strlen(s) - strpos(reverse(s), ')') - strpos(s, '(') + 2 AS m FROM src),
new AS (SELECT 1 AS batch, pos, name FROM (VALUES (1, 'Undergraduate'), (2, 'Graduate'),
                                                  (3, 'Professional')) t(pos, name)
        UNION ALL SELECT 2, 0, min(coalesce(value, '')) FROM cm
                  GROUP BY rtrim(lower(coalesce(value, '')), ' ')
        UNION ALL SELECT 3, 0, min(value) FROM mm GROUP BY rtrim(lower(value), ' ')),
terms AS (SELECT term_id, name, 0 AS batch,
                 CASE WHEN p > 0 AND m > 0 THEN replace(s, substr(s, p, m), '') ELSE s END AS s FROM cut
          UNION ALL SELECT (SELECT coalesce(max(term_id), 0) FROM src)
                           + row_number() OVER (ORDER BY batch, pos, name), name, batch, lower(name)
          FROM new),
slugged AS (SELECT term_id, name, batch,
                   replace(replace(replace(s, ',', ' and'), '&', 'and'), ' ', '_') AS slug FROM terms),
rows AS (SELECT DISTINCT 0 AS grp, h.tid AS term_id, 'category' AS taxonomy,
                coalesce(t.description, '') AS description, h.parent
         FROM term_hierarchy h JOIN term_data t USING (tid) WHERE h.tid IN (SELECT term_id FROM src)
         UNION ALL SELECT 1, term_id, 'degree', '', 0 FROM slugged
                   WHERE batch <= 1 AND slug IN ('undergraduate', 'graduate', 'professional')
         UNION ALL SELECT 2, term_id, 'class', '', 0 FROM slugged
                   WHERE batch <= 2 AND slug IN ('high_hchool_senior', 'college_freshman',
                         'college_sophomore', 'college_junior', 'college_senior', 'graduate_student')
         UNION ALL SELECT 3, term_id, 'major', '', 0 FROM slugged
                   WHERE rtrim(lower(name), ' ') IN (SELECT rtrim(lower(value), ' ') FROM mm)),
tax AS (SELECT row_number() OVER (ORDER BY grp, term_id, parent) AS tt, * FROM rows),
staged AS (SELECT sid AS nid, word AS value FROM search_index WHERE type = 'field_15'
           UNION ALL SELECT * FROM cm UNION ALL SELECT * FROM mm),
links AS (SELECT nid AS object_id, tt FROM staged JOIN slugged ON rtrim(lower(value), ' ') = rtrim(lower(name), ' ')
          JOIN tax USING (term_id)
          UNION ALL SELECT DISTINCT nid, tid FROM term_node)
,
wanted AS (SELECT object_id, tt, coalesce((SELECT min(t.tt) FROM tax t WHERE t.term_id = links.tt), 0) AS want
           FROM links),
placed AS (SELECT *, row_number() OVER (PARTITION BY object_id, want ORDER BY tt) AS n,
                  (object_id, want) IN (SELECT (object_id, tt) FROM links) AS held FROM wanted)
SELECT object_id, CASE WHEN n = 1 AND NOT held THEN want ELSE tt END AS term_taxonomy_id FROM placed
