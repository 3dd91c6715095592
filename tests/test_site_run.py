"""Whole-site runs: publication, reruns, stopped runs, resume and failing validation."""

from __future__ import annotations

import glob
import os
import shutil
import tempfile

import pytest

from sitemigrate.config import MigrationConfig
from sitemigrate.plans import run
from sitemigrate.plans.site import SitePlan
from sitemigrate.sources.publish import TargetStore
from sitemigrate.sources.schemas import SOURCE_SCHEMAS
from sitemigrate.sources.tables import SchemaMismatch, Sources
from sitemigrate.sources.validate import ValidationFailed

from .conftest import sf_dir
from .sites import GOLDEN, node, revision, write_site

ORDER = ["posts", "postmeta", "terms", "term_taxonomy", "term_relationships", "comments", "links"]


def counts(df):
    return {r.target: r.row_count for r in df.collect()}


def published_rows(spark, target):
    store = TargetStore(spark, target)
    return {name: sorted(tuple(r) for r in spark.read.parquet(w.path).collect())
            for name, w in store.published().items()}


def test_site_publishes_all_targets_and_reruns_identically(spark):
    target = tempfile.mkdtemp(prefix="targets-")
    first = counts(run.migrate_site(spark, sf_dir("0.001"), target))
    assert list(first) == ORDER and first["comments"] == 0 and first["links"] == 0
    rows1 = published_rows(spark, target)
    second = counts(run.migrate_site(spark, sf_dir("0.001"), target))
    assert second == first
    assert published_rows(spark, target) == rows1
    assert sum(r[5] for r in rows1["term_taxonomy"]) == first["term_relationships"]


def test_stopped_run_publishes_nothing_and_resume_completes_it(spark):
    target = tempfile.mkdtemp(prefix="targets-")
    whole = tempfile.mkdtemp(prefix="targets-")
    want = counts(run.migrate_site(spark, sf_dir("0.001"), whole))
    with pytest.raises(run.StopRequested):
        run.migrate_site(spark, sf_dir("0.001"), target, stop_after=3)
    assert TargetStore(spark, target).published() == {}
    assert counts(run.resume_site_migration(spark, sf_dir("0.001"), target)) == want
    assert published_rows(spark, target) == published_rows(spark, whole)
    events = len(TargetStore(spark, target).events())
    assert counts(run.resume_site_migration(spark, sf_dir("0.001"), target)) == want
    assert len(TargetStore(spark, target).events()) == events


def test_failed_validation_keeps_previous_publication(spark):
    target = tempfile.mkdtemp(prefix="targets-")
    good = write_site(spark, GOLDEN)
    run.migrate_site(spark, good, target)
    before = TargetStore(spark, target).published()
    tables = dict(GOLDEN)
    # A node row without an id breaks a promise the migration relies on.
    tables["node"] = GOLDEN["node"] + [node(None, 41, "D", 0, 0, "scholarship", 1)]
    bad = write_site(spark, tables)
    with pytest.raises(ValidationFailed):
        run.migrate_site(spark, bad, target)
    assert TargetStore(spark, target).published() == before


def test_schema_mismatch_fails_the_run(spark):
    folder = write_site(spark, GOLDEN)
    broken = tempfile.mkdtemp(prefix="site-")
    for name in os.listdir(folder):
        df = spark.read.parquet(os.path.join(folder, name))
        if name == "node.parquet":
            df = df.withColumn("status", df["status"].cast("string"))
        df.write.parquet(os.path.join(broken, name))
    with pytest.raises(SchemaMismatch):
        run.migrate_site(spark, broken, tempfile.mkdtemp(prefix="targets-"))


def test_incremental_merge_ends_equal_to_a_fresh_migration(spark):
    target = tempfile.mkdtemp(prefix="targets-")
    old = dict(GOLDEN)
    old["node"] = [node(1, 11, "Old title", 0, 0, "scholarship", 1),
                   node(4, 41, "Gone", 0, 0, "scholarship", 1)] + GOLDEN["node"][1:]
    old["node_revisions"] = GOLDEN["node_revisions"] + [(41, 4, 7, "t", "gone", "t4", "", 0, 1)]
    run.migrate_site(spark, write_site(spark, old), target)
    current = write_site(spark, GOLDEN)
    merged = run.incremental_posts_merge(spark, current, target)
    fresh = SitePlan(Sources(spark, current), MigrationConfig())
    assert sorted(tuple(r) for r in merged.collect()) == sorted(tuple(r) for r in fresh.posts.collect())
    store = TargetStore(spark, target)
    meta = sorted(tuple(r) for r in store.read("postmeta").collect())
    assert meta == sorted(tuple(r) for r in fresh.postmeta.collect())
    events = len(store.events())
    run.incremental_posts_merge(spark, current, target)
    assert len(store.events()) == events


def test_taxonomy_merge_keeps_published_ids(spark):
    target = tempfile.mkdtemp(prefix="targets-")
    run.migrate_site(spark, write_site(spark, GOLDEN), target)
    store = TargetStore(spark, target)
    old_terms = {(r.taxonomy, r.name): r.term_id for r in store.read("terms").collect()}
    old_tax = {(r.term_id, r.taxonomy): r.term_taxonomy_id for r in store.read("term_taxonomy").collect()}
    changed = dict(GOLDEN)
    # Made-up additions: a new tag term on item 2 and a new major code on item 1.
    changed["term_data"] = GOLDEN["term_data"] + [(5, 1, "Zoology Club", "d5", 0)]
    changed["term_hierarchy"] = GOLDEN["term_hierarchy"] + [(5, 20)]
    changed["term_node"] = GOLDEN["term_node"] + [(2, 5)]
    changed["content_field_fields"] = GOLDEN["content_field_fields"] + [(12, 0, 1, "7")]
    tax = run.incremental_taxonomy_merge(spark, write_site(spark, changed), target)
    terms = {(r.taxonomy, r.name): r.term_id for r in store.read("terms").collect()}
    for key, term_id in old_terms.items():
        assert terms[key] == term_id
    rows = {(r.term_id, r.taxonomy): r for r in tax.collect()}
    for key, tt in old_tax.items():
        assert rows[key].term_taxonomy_id == tt
    assert terms[("category", "Zoology Club")] == 5
    assert terms[("major", "Major 7")] > max(old_terms.values())
    assert rows[(5, "category")].parent == 20
    links = store.read("term_relationships")
    assert {r.term_taxonomy_id for r in links.collect()} <= {r.term_taxonomy_id for r in rows.values()}
    assert sum(r["count"] for r in rows.values()) == links.count()


def test_new_source_term_with_a_taken_id_keeps_one_published_id(spark):
    target = tempfile.mkdtemp(prefix="targets-")
    run.migrate_site(spark, write_site(spark, GOLDEN), target)
    store = TargetStore(spark, target)
    taken = min(r.term_id for r in store.read("terms").collect() if r.taxonomy == "degree")
    changed = dict(GOLDEN)
    # A made-up source term whose id a degree term already has.
    changed["term_data"] = GOLDEN["term_data"] + [(taken, 1, "Zoology Club", "d5", 0)]
    changed["term_hierarchy"] = GOLDEN["term_hierarchy"] + [(taken, 20)]
    changed["term_node"] = GOLDEN["term_node"] + [(2, taken)]
    source = write_site(spark, changed)
    seen = []
    for _ in range(3):
        run.incremental_taxonomy_merge(spark, source, target)
        seen.append(sorted(tuple(r) for r in store.read("terms").collect()))
    assert seen[0] == seen[1] == seen[2]
    ids = [r[0] for r in seen[0] if "Zoology Club" in r or r[1] == "Zoology Club"]
    assert len(ids) == 1 and ids[0] != taken


def test_resume_starts_afresh_when_the_source_files_were_replaced(spark):
    target, whole = (tempfile.mkdtemp(prefix="targets-") for _ in range(2))
    source = write_site(spark, GOLDEN)
    with pytest.raises(run.StopRequested):
        run.migrate_site(spark, source, target, stop_after=1)
    changed = dict(GOLDEN)
    changed["node"] = [node(1, 11, "Another title", 0, 0, "scholarship", 1)] + GOLDEN["node"][1:]
    fresh = write_site(spark, changed)
    old, new = (sorted(glob.glob(f"{f}/node.parquet/part-*"))[0] for f in (source, fresh))
    for prefix, suffix in (("", ""), (".", ".crc")):
        shutil.copyfile(*(os.path.join(os.path.dirname(f), prefix + os.path.basename(f) + suffix)
                          for f in (new, old)))
    run.resume_site_migration(spark, source, target)
    run.migrate_site(spark, fresh, whole)
    assert published_rows(spark, target) == published_rows(spark, whole)


def test_posts_merge_removes_links_of_deleted_posts(spark):
    target = tempfile.mkdtemp(prefix="targets-")
    run.migrate_site(spark, write_site(spark, GOLDEN), target)
    changed = dict(GOLDEN)
    changed["node"] = GOLDEN["node"][1:]
    run.incremental_posts_merge(spark, write_site(spark, changed), target)
    rows = published_rows(spark, target)
    assert {r[0] for r in rows["posts"]} == {2} == {r[0] for r in rows["term_relationships"]}
    assert sum(r[5] for r in rows["term_taxonomy"]) == len(rows["term_relationships"])


def test_sources_replaced_during_a_run_stop_it(spark, monkeypatch):
    """New field rows arrive after the posts were written; old posts must not get new terms."""
    target = tempfile.mkdtemp(prefix="targets-")
    source = write_site(spark, GOLDEN)
    build = run.build_targets

    def build_then_change(*args, **kwargs):
        written = build(*args, **kwargs)
        (spark.createDataFrame([(11, 2, 1, "3")], SOURCE_SCHEMAS["content_field_class"]).coalesce(1)
         .write.mode("append").parquet(f"{source}/content_field_class.parquet"))
        return written

    monkeypatch.setattr(run, "build_targets", build_then_change)
    with pytest.raises(run.SourcesChanged):
        run.migrate_site(spark, source, target)
    assert TargetStore(spark, target).published() == {}


def test_merges_refuse_invalid_sources(spark):
    tables = dict(GOLDEN)
    tables["node"] = GOLDEN["node"] + [node(1, 11, "Again", 0, 0, "scholarship", 1)]
    bad, target = write_site(spark, tables), tempfile.mkdtemp(prefix="targets-")
    for merge in (run.incremental_posts_merge, run.incremental_taxonomy_merge):
        with pytest.raises(ValidationFailed):
            merge(spark, bad, target)
    assert TargetStore(spark, target).published() == {}


def test_revisions_are_added_beside_unchanged_posts(spark):
    target = tempfile.mkdtemp(prefix="targets-")
    tables = dict(GOLDEN)
    # A newer draft of item 1, twice, and a revision of an item that is no post.
    draft = revision(12, 1, "draft<p>&nbsp;</p>", " t ", timestamp=60, uid=9, title="New")
    tables["node_revisions"] = GOLDEN["node_revisions"] + [draft, draft, revision(30, 3, "p", "p")]
    source = write_site(spark, tables)
    run.migrate_site(spark, source, target)
    store = TargetStore(spark, target)
    before = sorted(tuple(r) for r in store.read("posts").collect())
    added = {r.id: r for r in run.add_revisions(spark, source, target).collect()}
    assert [(i, r.post_parent, r.post_content) for i, r in sorted(added.items())] == [
        (3, 1, "old"), (4, 1, "draft")]
    assert (added[4].post_author, added[4].post_title, added[4].post_excerpt, added[4].post_name,
            added[4].post_type, added[4].post_status) == (
        9, "New", " t ", "1-revision-v1", "revision", "inherit")
    kept = run.published_posts(store, MigrationConfig())
    assert sorted(tuple(r) for r in kept.collect()) == before
    assert store.read("posts").count() == len(before) + 2
    merged = run.incremental_posts_merge(spark, source, target)
    assert sorted(tuple(r) for r in merged.collect()) == before


def test_major_labels_from_a_table(spark):
    """Listed codes get their label unchanged; unlisted and blank ones become 'Others'."""
    tables = dict(GOLDEN)
    tables["content_field_fields"] = [(11, i, 1, v) for i, v in enumerate(["1", " 2.0", "3", "4", None])]
    tables["content_field_fields"] += [(21, 0, 2, "5"), (21, 1, 2, "x")]
    labels = spark.createDataFrame([(1, "Law "), (2, "law "), (3, "  "), (5, "Law "), (6, None)],
                                   "code int, label string")
    target = tempfile.mkdtemp(prefix="targets-")
    run.migrate_site(spark, write_site(spark, tables), target, major_labels=labels)
    found = run.linked_terms(TargetStore(spark, target), "major").collect()
    assert {(r.name, r.slug, r.posts) for r in found} == {
        ("Law ", "law", 2), ("law ", "law", 1), ("Others", "others", 2)}
