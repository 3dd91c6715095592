"""Streamed rows are derived once in a batch, and the terms of a result are numbered once."""

from __future__ import annotations

import tempfile

from sitemigrate.sources.tables import Sources
from sitemigrate.streaming import jobs, runner
from sitemigrate.streaming.jobs import stream_facet_counts

from .sites import GOLDEN, write_site


def test_derived_rows_are_computed_once(spark):
    computed = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    rows = spark.range(5).selectExpr("id", "id AS _key").mapInArrow(count, "id long, _key long")
    touched = spark.range(8).withColumnRenamed("id", "nid")
    marked = runner._with_deletions(rows, touched, "id bigint", 3).collect()
    assert {r._key for r in marked if r._live} == set(range(5))
    assert {r._key for r in marked if not r._live} >= {5, 6, 7}
    assert computed.value == 5


def test_ids_of_touched_posts_are_read_back_not_derived_again(spark):
    source = write_site(spark, GOLDEN)
    touched = spark.createDataFrame([(1,), (3,)], "nid bigint")
    ids = jobs._touched_ids(Sources(spark, source), touched)
    assert [r.id for r in ids.collect()] == [1]
    assert "Join" not in ids._jdf.queryExecution().analyzed().toString()


def test_facet_counts_read_numbered_terms(spark):
    found = stream_facet_counts(spark, write_site(spark, GOLDEN), tempfile.mkdtemp(prefix="state-"))
    assert {(r.name, r.published) for r in found.collect() if r.taxonomy == "category"} == {
        ("Law (JD)", 1), ("Arts & Sciences", 0)}
    assert "Window" not in found._jdf.queryExecution().analyzed().toString()
