-- Class and major codes decoded by splicing the label into the stored text.
WITH lc AS (SELECT c.* FROM content_field_class c
            JOIN (SELECT nid, max(vid) AS vid FROM content_field_class GROUP BY nid) m USING (nid, vid)
            WHERE field_class_value IS NOT NULL),
lf AS (SELECT c.* FROM content_field_fields c
       JOIN (SELECT nid, max(vid) AS vid FROM content_field_fields GROUP BY nid) m USING (nid, vid)
       WHERE field_fields_value IS NOT NULL),
kc AS (SELECT nid, vid, delta, field_class_value AS value,
              TRY_CAST(trim(field_class_value) AS DOUBLE) AS d FROM lc),
kf AS (SELECT nid, vid, delta, field_fields_value AS value,
              TRY_CAST(trim(field_fields_value) AS DOUBLE) AS d FROM lf),
cc AS (SELECT *, CASE WHEN d = floor(d) AND d BETWEEN 1 AND 6 THEN CAST(d AS INTEGER) END AS k FROM kc),
cf AS (SELECT *, CASE WHEN d = floor(d) AND d BETWEEN 1 AND 114 THEN CAST(d AS INTEGER) END AS k FROM kf)
SELECT nid, vid, delta, 'class' AS field, value,
       CASE WHEN k IS NOT NULL THEN replace(value, CAST(k AS VARCHAR),
            CASE k WHEN 1 THEN 'High School Senior' WHEN 2 THEN 'College Freshman'
                   WHEN 3 THEN 'College Sophomore' WHEN 4 THEN 'College Junior'
                   WHEN 5 THEN 'College Senior' WHEN 6 THEN 'Graduate Student' END) END AS decoded
FROM cc
UNION ALL
SELECT nid, vid, delta, 'major', value,
       CASE WHEN k IS NULL THEN value
            ELSE replace(value, CAST(k AS VARCHAR),
                 CASE WHEN k = 18 THEN 'Major 16' WHEN k = 30 THEN 'Major 29'
                      WHEN k = 108 THEN 'Major 28' ELSE 'Major ' || CAST(k AS VARCHAR) END) END
FROM cf
