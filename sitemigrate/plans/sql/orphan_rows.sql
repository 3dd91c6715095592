-- Source rows naming items or terms the migration does not carry.
WITH p AS (SELECT nid AS id FROM node
           WHERE type = 'scholarship' AND vid IN (SELECT vid FROM node_revisions)),
it AS (SELECT nid, nid IN (SELECT id FROM p) AS is_post FROM node),
t AS (SELECT 'node_revisions' AS table_name, nid AS nid FROM node_revisions
    UNION ALL SELECT 'term_node' AS table_name, nid AS nid FROM term_node
    UNION ALL SELECT 'search_index' AS table_name, sid AS nid FROM search_index
    UNION ALL SELECT 'content_field_class' AS table_name, nid AS nid FROM content_field_class
    UNION ALL SELECT 'content_field_fields' AS table_name, nid AS nid FROM content_field_fields
    UNION ALL SELECT 'content_type_scholarship' AS table_name, nid AS nid FROM content_type_scholarship
    UNION ALL SELECT 'url_alias',
           CASE WHEN 'node/' || CAST(TRY_CAST(substr(src, 6) AS BIGINT) AS VARCHAR) = src
                THEN TRY_CAST(substr(src, 6) AS BIGINT) END
           FROM url_alias WHERE regexp_full_match(src, 'node/[0-9]+')),
r AS (SELECT t.table_name, CASE WHEN it.nid IS NULL THEN 'no_item'
                                WHEN NOT it.is_post THEN 'not_post' END AS reason
      FROM t LEFT JOIN it ON it.nid = t.nid)
SELECT table_name, reason, count(*) AS rows FROM r WHERE reason IS NOT NULL GROUP BY 1, 2
UNION ALL
SELECT 'term_node', 'no_term', count(*) FROM term_node WHERE tid NOT IN (SELECT tid FROM term_data)
HAVING count(*) > 0
UNION ALL
SELECT 'term_hierarchy', 'no_term', count(*) FROM term_hierarchy
WHERE tid NOT IN (SELECT tid FROM term_data)
   OR (parent <> 0 AND parent NOT IN (SELECT tid FROM term_data))
HAVING count(*) > 0
