"""Table changes as pure DataFrame functions: append, seed, upsert, update, delete.

Parquet tables are immutable, so each change returns a new DataFrame and a job writes the
result once.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import StructType


def conform(rows: DataFrame, schema: StructType, defaults: Mapping[str, object] | None = None
            ) -> DataFrame:
    """Select ``rows`` into ``schema``'s column order; omitted columns take their default."""
    defaults = defaults or {}
    cols = []
    for f in schema.fields:
        if f.name in rows.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(defaults.get(f.name)).cast(f.dataType).alias(f.name))
    return rows.select(*cols)


def append(target: DataFrame, rows: DataFrame, defaults: Mapping[str, object] | None = None
           ) -> DataFrame:
    """INSERT ... SELECT by column name: duplicates stay, missing columns take defaults."""
    return target.unionByName(conform(rows, target.schema, defaults))


def seed(spark: SparkSession, rows: Iterable[Sequence[object]], schema: str | StructType
         ) -> DataFrame:
    """Literal rows, such as the fixed degree terms."""
    return spark.createDataFrame(list(rows), schema)


def upsert(target: DataFrame, rows: DataFrame, keys: Sequence[str],
           order_by: Sequence[Column] | None = None) -> DataFrame:
    """Each incoming row wholly replaces the target row with its key.

    When several incoming rows share a key, the first by ``order_by`` wins. Rows of a table
    have no order of arrival, so without ``order_by`` the largest row by its columns wins.
    """
    w = Window.partitionBy(*keys).orderBy(*(order_by or [F.desc(c) for c in rows.columns]))
    rows = conform(rows.withColumn("_n", F.row_number().over(w)).where("_n = 1"), target.schema)
    return target.join(rows.select(*keys), list(keys), "left_anti").unionByName(rows)


def update_where(df: DataFrame, assignments: Mapping[str, Column], where: Column) -> DataFrame:
    """Rewrite columns on rows matching ``where``; rows where it is NULL are unchanged."""
    hit = F.coalesce(where, F.lit(False))
    return df.withColumns({c: F.when(hit, v).otherwise(F.col(c)) for c, v in assignments.items()})


def delete_where(df: DataFrame, where: Column) -> DataFrame:
    """Drop rows matching ``where``; rows where it is NULL stay."""
    return df.where(~F.coalesce(where, F.lit(False)))


def key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys held by more than one row, with their row counts."""
    return df.groupBy(*keys).count().where("count > 1")
