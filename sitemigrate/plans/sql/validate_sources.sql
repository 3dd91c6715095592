-- Violation counts per source table and check.
SELECT table_name, check_name, CAST(violations AS BIGINT) AS violations FROM (
SELECT 'node' AS table_name, 'rows' AS check_name, count(*) AS violations FROM node
UNION ALL SELECT 'node', 'null_key', count(*) FILTER (WHERE nid IS NULL) FROM node
UNION ALL SELECT 'node', 'repeated_rows', (SELECT count(*) FROM node) - (SELECT count(*) FROM (SELECT DISTINCT * FROM node))
UNION ALL SELECT 'node', 'conflicting_keys', (SELECT count(*) FROM (SELECT nid FROM (SELECT DISTINCT * FROM node) GROUP BY nid HAVING count(*) > 1))
UNION ALL SELECT 'node', 'missing_item', 0
UNION ALL SELECT 'node_revisions' AS table_name, 'rows' AS check_name, count(*) AS violations FROM node_revisions
UNION ALL SELECT 'node_revisions', 'null_key', count(*) FILTER (WHERE vid IS NULL) FROM node_revisions
UNION ALL SELECT 'node_revisions', 'repeated_rows', (SELECT count(*) FROM node_revisions) - (SELECT count(*) FROM (SELECT DISTINCT * FROM node_revisions))
UNION ALL SELECT 'node_revisions', 'conflicting_keys', (SELECT count(*) FROM (SELECT vid FROM (SELECT DISTINCT * FROM node_revisions) GROUP BY vid HAVING count(*) > 1))
UNION ALL SELECT 'node_revisions', 'missing_item', count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM node n WHERE n.nid = x.nid)) FROM node_revisions x
UNION ALL SELECT 'url_alias' AS table_name, 'rows' AS check_name, count(*) AS violations FROM url_alias
UNION ALL SELECT 'url_alias', 'null_key', count(*) FILTER (WHERE pid IS NULL) FROM url_alias
UNION ALL SELECT 'url_alias', 'repeated_rows', (SELECT count(*) FROM url_alias) - (SELECT count(*) FROM (SELECT DISTINCT * FROM url_alias))
UNION ALL SELECT 'url_alias', 'conflicting_keys', (SELECT count(*) FROM (SELECT pid FROM (SELECT DISTINCT * FROM url_alias) GROUP BY pid HAVING count(*) > 1))
UNION ALL SELECT 'url_alias', 'missing_item', 0
UNION ALL SELECT 'term_data' AS table_name, 'rows' AS check_name, count(*) AS violations FROM term_data
UNION ALL SELECT 'term_data', 'null_key', count(*) FILTER (WHERE tid IS NULL) FROM term_data
UNION ALL SELECT 'term_data', 'repeated_rows', (SELECT count(*) FROM term_data) - (SELECT count(*) FROM (SELECT DISTINCT * FROM term_data))
UNION ALL SELECT 'term_data', 'conflicting_keys', (SELECT count(*) FROM (SELECT tid FROM (SELECT DISTINCT * FROM term_data) GROUP BY tid HAVING count(*) > 1))
UNION ALL SELECT 'term_data', 'missing_item', 0
UNION ALL SELECT 'term_hierarchy' AS table_name, 'rows' AS check_name, count(*) AS violations FROM term_hierarchy
UNION ALL SELECT 'term_hierarchy', 'null_key', count(*) FILTER (WHERE tid IS NULL OR parent IS NULL) FROM term_hierarchy
UNION ALL SELECT 'term_hierarchy', 'repeated_rows', (SELECT count(*) FROM term_hierarchy) - (SELECT count(*) FROM (SELECT DISTINCT * FROM term_hierarchy))
UNION ALL SELECT 'term_hierarchy', 'conflicting_keys', (SELECT count(*) FROM (SELECT tid, parent FROM (SELECT DISTINCT * FROM term_hierarchy) GROUP BY tid, parent HAVING count(*) > 1))
UNION ALL SELECT 'term_hierarchy', 'missing_item', 0
UNION ALL SELECT 'term_node' AS table_name, 'rows' AS check_name, count(*) AS violations FROM term_node
UNION ALL SELECT 'term_node', 'null_key', count(*) FILTER (WHERE nid IS NULL OR tid IS NULL) FROM term_node
UNION ALL SELECT 'term_node', 'repeated_rows', (SELECT count(*) FROM term_node) - (SELECT count(*) FROM (SELECT DISTINCT * FROM term_node))
UNION ALL SELECT 'term_node', 'conflicting_keys', (SELECT count(*) FROM (SELECT nid, tid FROM (SELECT DISTINCT * FROM term_node) GROUP BY nid, tid HAVING count(*) > 1))
UNION ALL SELECT 'term_node', 'missing_item', count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM node n WHERE n.nid = x.nid)) FROM term_node x
UNION ALL SELECT 'search_index' AS table_name, 'rows' AS check_name, count(*) AS violations FROM search_index
UNION ALL SELECT 'search_index', 'null_key', count(*) FILTER (WHERE sid IS NULL OR word IS NULL OR type IS NULL) FROM search_index
UNION ALL SELECT 'search_index', 'repeated_rows', (SELECT count(*) FROM search_index) - (SELECT count(*) FROM (SELECT DISTINCT * FROM search_index))
UNION ALL SELECT 'search_index', 'conflicting_keys', (SELECT count(*) FROM (SELECT sid, word, type FROM (SELECT DISTINCT * FROM search_index) GROUP BY sid, word, type HAVING count(*) > 1))
UNION ALL SELECT 'search_index', 'missing_item', count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM node n WHERE n.nid = x.sid)) FROM search_index x
UNION ALL SELECT 'content_field_class' AS table_name, 'rows' AS check_name, count(*) AS violations FROM content_field_class
UNION ALL SELECT 'content_field_class', 'null_key', count(*) FILTER (WHERE vid IS NULL OR delta IS NULL) FROM content_field_class
UNION ALL SELECT 'content_field_class', 'repeated_rows', (SELECT count(*) FROM content_field_class) - (SELECT count(*) FROM (SELECT DISTINCT * FROM content_field_class))
UNION ALL SELECT 'content_field_class', 'conflicting_keys', (SELECT count(*) FROM (SELECT vid, delta FROM (SELECT DISTINCT * FROM content_field_class) GROUP BY vid, delta HAVING count(*) > 1))
UNION ALL SELECT 'content_field_class', 'missing_item', count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM node n WHERE n.nid = x.nid)) FROM content_field_class x
UNION ALL SELECT 'content_field_fields' AS table_name, 'rows' AS check_name, count(*) AS violations FROM content_field_fields
UNION ALL SELECT 'content_field_fields', 'null_key', count(*) FILTER (WHERE vid IS NULL OR delta IS NULL) FROM content_field_fields
UNION ALL SELECT 'content_field_fields', 'repeated_rows', (SELECT count(*) FROM content_field_fields) - (SELECT count(*) FROM (SELECT DISTINCT * FROM content_field_fields))
UNION ALL SELECT 'content_field_fields', 'conflicting_keys', (SELECT count(*) FROM (SELECT vid, delta FROM (SELECT DISTINCT * FROM content_field_fields) GROUP BY vid, delta HAVING count(*) > 1))
UNION ALL SELECT 'content_field_fields', 'missing_item', count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM node n WHERE n.nid = x.nid)) FROM content_field_fields x
UNION ALL SELECT 'content_type_scholarship' AS table_name, 'rows' AS check_name, count(*) AS violations FROM content_type_scholarship
UNION ALL SELECT 'content_type_scholarship', 'null_key', count(*) FILTER (WHERE vid IS NULL) FROM content_type_scholarship
UNION ALL SELECT 'content_type_scholarship', 'repeated_rows', (SELECT count(*) FROM content_type_scholarship) - (SELECT count(*) FROM (SELECT DISTINCT * FROM content_type_scholarship))
UNION ALL SELECT 'content_type_scholarship', 'conflicting_keys', (SELECT count(*) FROM (SELECT vid FROM (SELECT DISTINCT * FROM content_type_scholarship) GROUP BY vid HAVING count(*) > 1))
UNION ALL SELECT 'content_type_scholarship', 'missing_item', count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM node n WHERE n.nid = x.nid)) FROM content_type_scholarship x
)
