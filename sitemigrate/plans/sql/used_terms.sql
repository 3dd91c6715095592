-- Source terms with a hierarchy row and at least one tagged item.
SELECT tid, name FROM term_data
WHERE tid IN (SELECT tid FROM term_hierarchy) AND tid IN (SELECT tid FROM term_node)
