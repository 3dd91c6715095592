"""What a site migrated by the legacy script must lose and gain."""

from __future__ import annotations

import pytest

from sitemigrate.plans import legacy
from sitemigrate.plans.repair import repair_legacy_site
from .sites import GOLDEN, write_site

TARGETS = ("migrate_posts", "migrate_postmeta", "migrate_terms", "migrate_term_taxonomy",
           "migrate_term_relationships")

STATE = """
SELECT id AS object_id, 'post_name' AS part, post_name AS value FROM ({0})
UNION SELECT * FROM ({1})
UNION SELECT l.object_id, coalesce(t.taxonomy, 'broken link'),
             CASE WHEN t.taxonomy IS NULL THEN CAST(l.term_taxonomy_id AS VARCHAR) ELSE n.name END
      FROM ({4}) l LEFT JOIN ({3}) t USING (term_taxonomy_id) LEFT JOIN ({2}) n USING (term_id)
"""


def test_small_site(spark):
    """The flat name that the script blanks, a page's tag, and a major filed as stored."""
    source = write_site(spark, GOLDEN)
    rows = {tuple(r) for r in repair_legacy_site(spark, source).collect()}
    assert {(2, "post_name", "", "remove"), (2, "post_name", "b", "add"),
            (3, "category", "Arts & Sciences", "remove"), (2, "major", "Others", "add")} <= rows
    staged = sorted(tuple(r) for r in legacy.multi_value_meta(spark, source).collect())
    assert staged == [(1, "field_class_value", "1"), (1, "field_class_value", "2"),
                      (2, "field_majors_value", "48"), (2, "field_majors_value", "999")]
    derived = [(r.name, r.slug) for r in legacy.derive_terms(spark, source).orderBy("term_id").collect()]
    assert derived == [("College Freshman", "college_freshman"),
                       ("High School Senior", "high_school_senior"), ("999", "999"),
                       ("Major 48", "major_48")]
