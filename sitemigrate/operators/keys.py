"""Key assignment and remapping.

``assign_ids`` numbers rows consecutively in a given order without a single-partition
window over the data: rows are numbered within coarse, order-preserving buckets, and each
bucket is offset by the sizes of the buckets below it (a table with one row per bucket).
``number_rows`` does the same for a table of any size and value range, by sorted partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from ..session import materialize


def numeric_bucket(df: DataFrame, col: str, max_buckets: int = 4096,
                   apply_to: str | None = None) -> Column:
    """An order-preserving bucket of a numeric column with at most ``max_buckets`` values.

    Reads the column's range in ``df`` with one small aggregate; the bucket is computed on
    column ``apply_to`` (default ``col``) of the frame it is used on.
    """
    lo, hi = df.agg(F.min(col), F.max(col)).first()
    if lo is None:
        return F.lit(0)
    width = max(1, -(-(hi - lo + 1) // max_buckets))
    return F.floor((F.col(apply_to or col) - F.lit(lo)) / F.lit(width))


def assign_ids(df: DataFrame, id_col: str, order_by: Sequence[Column | str], start: int = 1,
               bucket: Column | None = None, start_from: DataFrame | None = None) -> DataFrame:
    """Ids ``start``, ``start + 1``, ... following ``order_by``; the same under any partitioning.

    ``bucket`` must never decrease along ``order_by``. Without one, all rows share a bucket,
    which is meant for inputs bounded by a code list. ``start_from``, a one-row DataFrame
    with a column ``start``, supplies a start computed by Spark instead of ``start``.
    """
    order = [F.col(c) if isinstance(c, str) else c for c in order_by]
    if bucket is None:
        # One bucket: a plain row number, meant for inputs bounded by a code list.
        numbered = df.withColumn("_rn", F.row_number().over(Window.orderBy(*order)))
        if start_from is not None:
            one = F.broadcast(start_from.select(F.lit(0).alias("_k"), "start"))
            numbered = (numbered.withColumn("_k", F.lit(0)).join(one, "_k")
                        .withColumn(id_col, (F.col("start") + F.col("_rn") - 1).cast("bigint"))
                        .drop("start", "_k"))
        else:
            numbered = numbered.withColumn(id_col, (F.lit(start) + F.col("_rn") - 1).cast("bigint"))
        return numbered.drop("_rn")
    tagged = df.withColumn("_bucket", bucket)
    numbered = tagged.withColumn(
        "_rn", F.row_number().over(Window.partitionBy("_bucket").orderBy(*order)))
    below = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (tagged.groupBy("_bucket").count()
               .withColumn("_off", F.coalesce(F.sum("count").over(below), F.lit(0)))
               .drop("count"))
    if start_from is not None:
        offsets = (offsets.withColumn("_k", F.lit(0))
                   .join(start_from.select(F.lit(0).alias("_k"), "start"), "_k")
                   .withColumn("_off", F.col("_off") + F.col("start") - 1)
                   .drop("_k", "start"))
        base = F.lit(1)
    else:
        base = F.lit(start)
    return (numbered.join(F.broadcast(offsets), "_bucket")
            .withColumn(id_col, (base + F.col("_off") + F.col("_rn") - 1).cast("bigint"))
            .drop("_bucket", "_rn", "_off"))


def number_rows(df: DataFrame, id_col: str, order_by: Sequence[str], start: int = 1) -> DataFrame:
    """Ids ``start``, ``start + 1``, ... in the order of ``order_by``, without gaps.

    For tables of any size: rows are sorted into ranges, written once with their place in
    their range, and offset by the sizes of the ranges before theirs. ``order_by`` must tell
    all rows apart; otherwise equal rows are numbered in any order.
    """
    # The id holds the partition above its lowest 33 bits and the row's place below.
    place = F.monotonically_increasing_id()
    rows = materialize(df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
                       .withColumn("_place", place), "numbered")
    part = F.shiftright("_place", 33)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.groupBy(part.alias("_part")).agg(F.count("*").alias("_n"))
               .select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")))
    own = F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))
    return (rows.withColumn("_part", part).join(offsets, "_part")
            .withColumn(id_col, (F.lit(start) + F.col("_before") + own).cast("bigint"))
            .drop("_place", "_part", "_before"))


def remap_keys(df: DataFrame, col: str, mapping: DataFrame, unique_by: Sequence[str],
               on_miss: str = "zero", keep_old: str | None = None) -> DataFrame:
    """Swap ``col`` for the mapped key, skipping rows whose move would collide.

    ``mapping`` has columns ``old`` and ``new``; an old key with several new keys takes the
    lowest. A row moves only if no row held its new key (together with the other
    ``unique_by`` columns) before the change and it has the lowest old value among the rows
    wanting that key; one of exact duplicates moves. A row with no mapping becomes 0
    (``on_miss="zero"``), stays (``"keep"``) or is dropped (``"drop"``). ``keep_old`` names
    a column that keeps each row's value before the change.
    """
    others = [c for c in unique_by if c != col]
    m = mapping.groupBy("old").agg(F.min("new").alias("_new"))
    rows = df.join(m, F.col(col) == F.col("old"), "left").drop("old")
    if on_miss == "drop":
        rows = rows.where(F.col("_new").isNotNull())
    wanted = F.coalesce(F.col("_new"), F.lit(0) if on_miss == "zero" else F.col(col))
    rows = rows.withColumn("_want", wanted)
    held = df.select(*others, F.col(col).alias("_want")).distinct().withColumn("_held", F.lit(True))
    rows = rows.join(held, [*others, "_want"], "left")
    w = Window.partitionBy(*others, "_want").orderBy(F.col(col))
    rows = rows.withColumn("_first", F.row_number().over(w) == 1)
    moves = (F.col("_want") == F.col(col)) | (F.col("_held").isNull() & F.col("_first"))
    if keep_old:
        rows = rows.withColumn(keep_old, F.col(col))
    return (rows.withColumn(col, F.when(moves, F.col("_want")).otherwise(F.col(col)))
                .drop("_new", "_want", "_held", "_first"))
