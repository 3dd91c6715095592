"""Three-way merges on small posts: edits stay, source changes arrive, conflicts are told."""

from __future__ import annotations

import tempfile

from sitemigrate.plans.edits import merge_site_edits
from sitemigrate.sources.publish import TargetStore

from .sites import GOLDEN, write_site


def test_merge_and_conflicts(spark):
    source, target = write_site(spark, GOLDEN), tempfile.mkdtemp(prefix="targets-")
    schema = "id long, post_title string, post_excerpt string, post_content string"
    # The source has titles A and B, teasers t1 and t2, and bodies xy and z.
    base = spark.createDataFrame([(1, "old", "t1", "xy")], schema)
    site = spark.createDataFrame([(1, "mine", "edited", "xy"), (2, "B", "t2", "mine"), (9, "", "", "")], schema)
    rows = {tuple(r[:4]) + (tuple(r.conflicts),)
            for r in merge_site_edits(spark, source, base, site, target).collect()}
    assert rows == {(1, "mine", "edited", "xy", ("post_title",)), (2, "B", "t2", "mine", ())}
    store = TargetStore(spark, target)
    assert {(r.id, r.post_title, r.post_name) for r in store.read("posts").collect()} == {
        (1, "mine", "a"), (2, "B", "b")}
    assert [tuple(r) for r in store.read("post_conflicts").collect()] == [(1, "post_title", "mine", "A")]
