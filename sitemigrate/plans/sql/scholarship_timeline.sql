-- Periods between changes of a post's title, fields, class standings and majors.
WITH r AS (SELECT nid, timestamp, max(vid) AS vid, max_by(title, vid) AS title FROM node_revisions
           WHERE nid IN (SELECT nid FROM node WHERE type = 'scholarship'
                         AND vid IN (SELECT vid FROM node_revisions)) GROUP BY nid, timestamp),
f AS (SELECT DISTINCT * FROM content_type_scholarship),
c AS (SELECT vid, nid, list_sort(list(DISTINCT label)) AS classes
      FROM (SELECT vid, nid, CASE TRY_CAST(trim(field_class_value) AS DOUBLE)
                   WHEN 1 THEN 'High School Senior' WHEN 2 THEN 'College Freshman'
                   WHEN 3 THEN 'College Sophomore' WHEN 4 THEN 'College Junior'
                   WHEN 5 THEN 'College Senior' WHEN 6 THEN 'Graduate Student' END AS label
            FROM content_field_class) WHERE label IS NOT NULL GROUP BY vid, nid),
k AS (SELECT vid, nid, TRY_CAST(trim(field_fields_value) AS DOUBLE) AS x
      FROM content_field_fields WHERE field_fields_value IS NOT NULL),
m AS (SELECT vid, nid, list_sort(list(DISTINCT CASE WHEN x = floor(x) AND x BETWEEN 1 AND 114
             THEN 'Major ' || CAST(CASE x WHEN 18 THEN 16 WHEN 30 THEN 29 WHEN 108 THEN 28
                                   ELSE CAST(x AS INTEGER) END AS VARCHAR) ELSE 'Others' END)) AS majors
      FROM k GROUP BY vid, nid),
s AS (SELECT r.nid, r.timestamp AS t,
             {'title': r.title, 'need': field_need_value, 'uf': field_uf_value, 'gpa': field_gpa_value,
              'deadline': field_deadline_value, 'value': field_value_value,
              'expire': field_expire_value, 'classes': coalesce(classes, []),
              'majors': coalesce(majors, [])} AS s
      FROM r LEFT JOIN f USING (vid, nid) LEFT JOIN c USING (vid, nid) LEFT JOIN m USING (vid, nid)),
d AS (SELECT *, row_number() OVER w = 1 OR s IS DISTINCT FROM lag(s) OVER w AS new
      FROM s WINDOW w AS (PARTITION BY nid ORDER BY t))
SELECT nid AS post_id, make_timestamp(t * 1000000) AS valid_from,
       make_timestamp(lead(t) OVER (PARTITION BY nid ORDER BY t) * 1000000) AS valid_to, unnest(s)
FROM d WHERE new
