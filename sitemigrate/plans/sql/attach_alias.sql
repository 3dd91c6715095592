-- Migrated items with every alias of theirs, NULL when none.
SELECT n.nid, a.dst FROM node n
LEFT JOIN url_alias a ON a.src = 'node/' || CAST(n.nid AS VARCHAR)
WHERE n.type = 'scholarship'
