"""Reshaping wide and multi-valued fields into key/value meta rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F


def to_meta(df: DataFrame, id_col: str, value_col: str, key: str,
            where: Column | None = None) -> DataFrame:
    """Rows of ``(post_id, meta_key, meta_value)`` from one value column."""
    if where is not None:
        df = df.where(where)
    return df.select(F.col(id_col).alias("post_id"), F.lit(key).alias("meta_key"),
                     F.col(value_col).cast("string").alias("meta_value"))


def unpivot_fields(df: DataFrame, id_col: str, fields: Sequence[tuple[str, bool]]) -> DataFrame:
    """Each listed column becomes a meta row keyed by its name, in one pass.

    ``fields`` pairs a column with whether a NULL value still yields a row.
    """
    names = [name for name, _ in fields]
    keep_null = [name for name, keep in fields if keep]
    long = (df.select(F.col(id_col).alias("post_id"),
                      *[F.col(c).cast("string").alias(c) for c in names])
              .unpivot(["post_id"], names, "meta_key", "meta_value"))
    return long.where(F.col("meta_value").isNotNull() | F.col("meta_key").isin(keep_null))
