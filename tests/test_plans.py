"""Plan shape of the migration jobs: no Python in the plan, no cartesian products, pruned
and filtered scans, and no sort of revision bodies."""

from __future__ import annotations

import pytest

from sitemigrate.catalog import JOBS

CORE = ["migrate_posts", "migrate_postmeta", "latest_class_meta", "latest_major_meta",
        "degree_meta", "migrate_terms", "migrate_term_taxonomy", "migrate_term_relationships",
        "published_facet_counts", "word_document_frequency", "unknown_code_values"]


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", CORE)
def test_no_python_and_no_cartesian(spark, location, name):
    plan = physical(JOBS[name](spark, location))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct"):
        assert bad not in plan


def test_posts_scan_is_pruned_and_filtered(spark, location):
    plan = physical(JOBS["migrate_posts"](spark, location))
    assert "EqualTo(type,scholarship)" in plan
    assert "StringStartsWith(src,node/)" in plan
    assert "log:string" not in plan and "format:int" not in plan


def test_post_bodies_are_deduplicated_by_hashing(spark, location):
    plan = physical(JOBS["migrate_posts"](spark, location))
    # The only sort-based aggregate is the smallest alias per path (partial and final).
    assert "HashAggregate" in plan
    assert plan.count("SortAggregate") <= 2


@pytest.mark.parametrize("name", [
    "published_facet_counts", "degree_class_cube", "award_amount_by_major",
    "gpa_requirement_counts", "deadline_calendar", "expire_posts", "open_scholarships",
    "approx_award_quantiles", "posts_per_major_year", "post_documents", "keyword_search",
    "redirect_map", "post_name_collisions"])
def test_reports_read_no_bodies(spark, location, name):
    plan = physical(JOBS[name](spark, location))
    assert "body:string" not in plan and "teaser:string" not in plan
