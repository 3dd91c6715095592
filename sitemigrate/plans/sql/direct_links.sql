-- Distinct (item, term id) tag pairs.
SELECT DISTINCT nid AS object_id, tid AS term_taxonomy_id FROM term_node
