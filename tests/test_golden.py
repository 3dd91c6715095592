"""The three-item site migrated end to end, checked against hand-derived results."""

from __future__ import annotations

import datetime

import pytest

from sitemigrate.config import MigrationConfig, synthetic_major_labels
from sitemigrate.plans import posts as posts_plan
from sitemigrate.plans.site import SitePlan
from sitemigrate.sources.tables import Sources

from .sites import GOLDEN, write_site


@pytest.fixture(scope="module")
def golden(spark):
    return write_site(spark, GOLDEN)


@pytest.fixture(scope="module")
def site(spark, golden):
    labels = list(synthetic_major_labels())
    labels[47] = "Film and Media Studies (IDS)"
    return SitePlan(Sources(spark, golden), MigrationConfig(major_labels=tuple(labels)))


def test_posts(site):
    rows = {r.id: r for r in site.posts.collect()}
    assert sorted(rows) == [1, 2]
    assert (rows[1].post_name, rows[1].post_content, rows[1].post_type, rows[1].post_status) == (
        "a", "xy", "post", "publish")
    assert (rows[2].post_name, rows[2].post_content, rows[2].post_status) == ("b", "z", "private")
    assert rows[1].post_date == datetime.datetime(1970, 1, 1)
    assert rows[1].post_modified == datetime.datetime(1970, 1, 2)
    assert rows[1].post_excerpt == "t1"


def test_posts_as_written_blank_the_flat_name(spark, golden):
    src = Sources(spark, golden)
    rows = {r.id: r.post_name for r in
            posts_plan.migrate_posts_as_written(src.node, src.node_revisions, src.url_alias).collect()}
    assert rows == {1: "a", 2: ""}


def test_meta(site):
    meta = {(r.post_id, r.meta_key): r.meta_value for r in site.postmeta.collect()}
    assert meta == {(1, "field_need_value"): "1", (1, "field_uf_value"): None,
                    (1, "field_deadline_value"): "2018-03-01", (1, "field_value_value"): "500"}


def test_terms(site):
    terms = {r.term_id: (r.slug, r.taxonomy) for r in site.terms.collect()}
    assert terms == {
        10: ("law", "category"), 20: ("arts_and_sciences", "category"),
        21: ("undergraduate", "degree"), 22: ("graduate", "degree"),
        23: ("professional", "degree"), 24: ("college_freshman", "class"),
        25: ("high_school_senior", "class"), 26: ("film_and_media_studies", "major"),
        27: ("others", "major")}


def test_taxonomy_and_links(site):
    tax = {r.term_taxonomy_id: (r.term_id, r.parent, r["count"], r.description)
           for r in site.term_taxonomy.collect()}
    assert {k: v[0] for k, v in tax.items()} == {i: t for i, t in
                                                 zip(range(1, 10), [10, 20, 21, 22, 23, 24, 25, 26, 27])}
    assert tax[2][1] == 10 and tax[1][1] == 0
    assert tax[1][3] == "d10" and tax[3][3] == ""
    assert {k: v[2] for k, v in tax.items()} == {1: 1, 2: 1, 3: 0, 4: 1, 5: 0, 6: 1, 7: 1, 8: 1, 9: 1}
    links = sorted((r.object_id, r.term_taxonomy_id) for r in site.links.collect())
    assert links == [(1, 1), (1, 4), (1, 6), (1, 7), (2, 2), (2, 8), (2, 9)]


def test_legacy_migration_reproduces_the_script(spark, golden):
    from sitemigrate.plans.legacy import LegacyMigration
    labels = list(synthetic_major_labels())
    labels[47] = "Film and Media Studies (IDS)"
    legacy = LegacyMigration(Sources(spark, golden),
                             MigrationConfig(major_labels=tuple(labels)))
    terms = {r.term_id: r.slug for r in legacy.terms.collect()}
    assert terms == {10: "law_", 20: "arts_and_sciences", 21: "undergraduate", 22: "graduate",
                     23: "professional", 24: "college_freshman", 25: "high_school_senior",
                     26: "999", 27: "film_and_media_studies_(ids)"}
    tax = {r.term_taxonomy_id: (r.term_id, r.taxonomy, r["count"]) for r in legacy.term_taxonomy.collect()}
    assert {k: v[0] for k, v in tax.items()} == {1: 10, 2: 20, 3: 21, 4: 22, 5: 23, 6: 24, 7: 26, 8: 27}
    assert {k for k, v in tax.items() if v[2] == 1} == {4, 6, 7, 8}
    assert all(v[2] in (0, 1) for v in tax.values())
    before = sorted(tuple(r) for r in legacy.links_before_remap.collect())
    assert before == [(1, 4), (1, 6), (1, 10), (2, 7), (2, 8), (2, 20), (3, 20)]
    final = sorted(tuple(r) for r in legacy.term_relationships.collect())
    assert final == [(1, 0), (1, 1), (1, 6), (2, 0), (2, 2), (2, 8), (3, 2)]
