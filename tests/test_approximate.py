"""Approximate and learned results within their stated error, against exact brute force."""

from __future__ import annotations

import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from sitemigrate.plans import reports, similarity
from sitemigrate.plans.site import plan

from .conftest import sf_dir


def test_approx_distinct_words_within_two_percent(spark, location):
    got = {r.type: r.distinct_words for r in reports.approx_distinct_words(spark, location).collect()}
    idx = spark.read.parquet(f"{location}/search_index.parquet")
    exact = {r.type: r.n for r in idx.groupBy("type").agg(F.countDistinct("word").alias("n")).collect()}
    exact[None] = idx.select("word").distinct().count()
    assert set(got) == set(exact)
    for t, n in exact.items():
        assert abs(got[t] - n) <= 0.02 * n


def test_approx_top_words_bounds(spark, location):
    got = {r.word: r.est_rows for r in reports.approx_top_words(spark, location).collect()}
    idx = spark.read.parquet(f"{location}/search_index.parquet")
    total = idx.count()
    exact = {r.word: r["count"] for r in idx.groupBy("word").count().collect()}
    for word, n in exact.items():
        if n >= 0.005 * total:
            assert word in got
        if n < 0.004 * total:
            assert word not in got
    for word, est in got.items():
        assert abs(est - exact[word]) <= 0.05 * exact[word]


def test_approx_award_quantiles_ranks(spark, location):
    p = plan(spark, location)
    pub = p.posts.where("post_status = 'publish'").select(F.col("id").alias("post_id"))
    amounts = sorted(r.a for r in p.postmeta.where("meta_key = 'field_value_value'")
                     .join(pub, "post_id", "left_semi")
                     .select(reports.award_amount("meta_value").alias("a")).collect() if r.a is not None)
    n = len(amounts)
    got = {r.p: r.amount for r in reports.approx_award_quantiles(spark, location).collect()}
    assert sorted(got) == [0.1, 0.25, 0.5, 0.75, 0.9]
    for prob, amount in got.items():
        ranks = [i + 1 for i, a in enumerate(amounts) if a == amount]
        assert any(abs(r - prob * n) <= 0.01 * n + 1 for r in ranks)


def _shingles(body: str, width: int = 5) -> set[str]:
    words = [w for w in re.split(r"\s+", re.sub(r"<[^>]*>", "", body).lower().strip()) if w]
    return {" ".join(words[i:i + width]) for i in range(len(words) - width + 1)}


def test_near_duplicate_posts_against_all_pairs(spark):
    where = sf_dir("0.01")
    posts = plan(spark, where).posts.select("id", "post_content").collect()
    sets = {r.id: _shingles(r.post_content) for r in posts}
    sets = {k: v for k, v in sets.items() if v}
    true = {}
    for a, b in combinations(sorted(sets), 2):
        inter = len(sets[a] & sets[b])
        if inter:
            true[(a, b)] = inter / len(sets[a] | sets[b])
    got = {(r.post_a, r.post_b): r.similarity
           for r in similarity.near_duplicate_posts(spark, where).collect()}
    for pair, sim in got.items():
        assert true[pair] >= 0.7
        assert abs(sim - true[pair]) <= 0.1 * true[pair]
    for pair, sim in true.items():
        if sim >= 0.9:
            assert pair in got


def test_near_duplicates_hash_each_body_once(spark):
    """Copies and near copies are found, and the comparison starts from written signatures."""
    words = [f"w{i}" for i in range(60)]
    bodies = {1: words, 2: words, 3: [*words[:59], "other"], 4: words[:4], 5: [f"x{w}" for w in words]}
    posts = spark.createDataFrame([(i, f"<p>{' '.join(w)}</p>") for i, w in bodies.items()],
                                  "id long, post_content string")
    found = similarity.near_duplicates(posts)
    assert {(r.post_a, r.post_b): r.similarity for r in found.collect()} == {
        (1, 2): 1.0, (1, 3): 55 / 57, (2, 3): 55 / 57}
    assert "xxhash64" not in found._jdf.queryExecution().optimizedPlan().toString()
