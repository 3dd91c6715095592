"""Operators on small made-up tables: ties, NULLs, ids, upserts and key remapping."""

from __future__ import annotations

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from sitemigrate.operators import keys, reshape, revisions, tables


def test_latest_rows_keeps_ties_and_hides_older_values(spark):
    df = spark.createDataFrame(
        [(1, 1, "old"), (1, 2, None), (1, 2, "b"), (2, 5, "x"), (None, 9, "n"), (3, None, "z")],
        "nid bigint, vid bigint, v string")
    got = sorted(((r.nid, r.vid, r.v) for r in revisions.latest_rows(df).collect()), key=str)
    assert got == sorted([(1, 2, None), (1, 2, "b"), (2, 5, "x")], key=str)
    assert revisions.latest_rows(df).where(F.col("v").isNotNull()).count() == 2


def test_latest_rows_equals_group_by_and_join_back(spark):
    df = spark.range(0, 500).select((F.col("id") % 37).alias("nid"), (F.col("id") % 11).alias("vid"),
                                    F.col("id").alias("v"))
    newest = df.groupBy("nid").agg(F.max("vid").alias("vid"))
    want = df.join(newest, ["nid", "vid"])
    assert revisions.latest_rows(df).exceptAll(want.select(*df.columns)).count() == 0
    assert revisions.latest_rows(df).count() == want.count()


def test_latest_row_picks_one_row_per_key(spark):
    df = spark.createDataFrame([(1, 1, "a"), (1, 3, None), (1, 3, None), (2, 2, "b")],
                               "nid bigint, vid bigint, v string")
    got = sorted((r.nid, r.vid, r.v) for r in revisions.latest_row(df).collect())
    assert got == [(1, 3, None), (2, 2, "b")]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(min_value=-1000, max_value=1000), min_size=1, max_size=60),
       st.integers(min_value=1, max_value=7))
def test_assign_ids_do_not_depend_on_partitioning(spark, values, parts):
    df = spark.createDataFrame([(v,) for v in values], "k bigint").repartition(parts)
    bucket = keys.numeric_bucket(df, "k", max_buckets=4)
    got = sorted((r.k, r.id) for r in keys.assign_ids(df, "id", ["k"], start=5, bucket=bucket).collect())
    ids = [i for _, i in got]
    assert sorted(ids) == list(range(5, 5 + len(values)))
    assert [k for k, _ in got] == sorted(values)
    assert all(a[1] < b[1] for a, b in zip(got, got[1:]) if a[0] < b[0])


def test_assign_ids_start_from_frame(spark):
    df = spark.createDataFrame([("b",), ("a",)], "name string")
    start = spark.createDataFrame([(41,)], "start bigint")
    got = {r.name: r.id for r in keys.assign_ids(df, "id", ["name"], start_from=start).collect()}
    assert got == {"a": 41, "b": 42}


def test_upsert_replaces_by_key(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, v string")
    rows = spark.createDataFrame([(2, "B2", 2), (2, "B1", 1), (3, "c", 1)], "id bigint, v string, o int")
    got = sorted(tuple(r) for r in tables.upsert(target, rows, ["id"], [F.col("o")]).collect())
    assert got == [(1, "a"), (2, "B1"), (3, "c")]
    got = sorted(tuple(r) for r in tables.upsert(target, rows.drop("o"), ["id"]).collect())
    assert got == [(1, "a"), (2, "B2"), (3, "c")]


def test_number_rows_leaves_no_gaps_over_many_partitions(spark):
    values = [(i * i % 1009 - 400, f"v{i}") for i in range(500)] + [(None, "n"), (10 ** 15, "far")]
    df = spark.createDataFrame(values, "k bigint, v string").repartition(7)
    got = {r.v: r.id for r in keys.number_rows(df, "id", ["k", "v"], start=5).collect()}
    ordered = sorted(values, key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    assert got == {v: n for n, (_, v) in enumerate(ordered, 5)}
    assert keys.number_rows(df.where("false"), "id", ["k"]).collect() == []


def test_update_and_delete_leave_null_predicates_alone(spark):
    df = spark.createDataFrame([("scholarship",), ("page",), (None,)], "t string")
    upd = tables.update_where(df, {"t": F.lit("post")}, F.col("t") == "scholarship")
    assert sorted((r.t or "") for r in upd.collect()) == ["", "page", "post"]
    kept = tables.delete_where(df, F.col("t") == "page")
    assert sorted((r.t or "") for r in kept.collect()) == ["", "scholarship"]


def test_append_takes_defaults(spark):
    target = spark.createDataFrame([(1, "a", 0)], "id bigint, name string, term_group bigint")
    rows = spark.createDataFrame([("b",)], "name string")
    got = sorted((tuple(r) for r in tables.append(target, rows, {"term_group": 0}).collect()), key=str)
    assert got == sorted([(None, "b", 0), (1, "a", 0)], key=str)


def test_key_violations(spark):
    df = spark.createDataFrame([(1,), (1,), (2,)], "id bigint")
    assert [tuple(r) for r in tables.key_violations(df, ["id"]).collect()] == [(1, 2)]


def test_remap_keys_skips_collisions(spark):
    links = spark.createDataFrame([(1, 10), (1, 20), (2, 10), (3, 30)], "object_id bigint, t bigint")
    mapping = spark.createDataFrame([(10, 20), (20, 1), (30, 3)], "old bigint, new bigint")
    got = sorted(tuple(r) for r in keys.remap_keys(links, "t", mapping, ["object_id", "t"]).collect())
    # (1, 10) would collide with the existing (1, 20); the others move.
    assert got == [(1, 1), (1, 10), (2, 20), (3, 3)]


def test_remap_keys_misses(spark):
    links = spark.createDataFrame([(1, 99)], "object_id bigint, t bigint")
    mapping = spark.createDataFrame([(10, 20)], "old bigint, new bigint")
    assert keys.remap_keys(links, "t", mapping, ["object_id", "t"]).first().t == 0
    assert keys.remap_keys(links, "t", mapping, ["object_id", "t"], on_miss="keep").first().t == 99
    assert keys.remap_keys(links, "t", mapping, ["object_id", "t"], on_miss="drop").count() == 0


def test_unpivot_fields_keeps_nulls_only_where_asked(spark):
    df = spark.createDataFrame([(1, None, None, "3.0")], "nid bigint, a string, b string, c string")
    got = sorted((r.meta_key, r.meta_value) for r in
                 reshape.unpivot_fields(df, "nid", [("a", True), ("b", False), ("c", False)]).collect())
    assert got == [("a", None), ("c", "3.0")]
