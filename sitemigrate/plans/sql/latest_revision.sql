-- Every class-field row at its item's largest revision.
SELECT c.nid, c.vid, c.delta, c.field_class_value FROM content_field_class c
JOIN (SELECT nid, max(vid) AS vid FROM content_field_class GROUP BY nid) m
  ON m.nid = c.nid AND m.vid = c.vid
