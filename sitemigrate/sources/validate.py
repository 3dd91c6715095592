"""Source validation: violation counts per table and check, before a migration runs.

Checks per table: 'rows', 'null_key' (a NULL identifying column), 'repeated_rows' (rows
minus distinct rows), 'conflicting_keys' (identifying values carried by rows that differ
elsewhere) and 'missing_item' (rows naming an item that has no node). Each table is
aggregated on its own; nothing is collected but the final counts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

from .schemas import ITEM_COLUMN, SOURCE_KEYS, SOURCE_SCHEMAS
from .tables import Sources

CHECKS = ("rows", "null_key", "repeated_rows", "conflicting_keys", "missing_item")

# Checks that break what the tables promise, and so stop a migration.
BLOCKING = {
    "null_key": tuple(SOURCE_SCHEMAS),
    "conflicting_keys": ("node", "node_revisions", "url_alias", "term_data",
                         "content_field_class", "content_field_fields",
                         "content_type_scholarship"),
}


class ValidationFailed(RuntimeError):
    """Sources break a promise the migration relies on."""


def table_checks(df: DataFrame, name: str, node_ids: DataFrame) -> DataFrame:
    """The five checks of one table as (table_name, check_name, violations) rows.

    Rows are first grouped by all their columns (partial aggregation collapses repeats
    map-side); the row, NULL-key and repeat counts come from one aggregate over the groups
    and the conflicts from a second grouping by the identifying columns.
    """
    keys = SOURCE_KEYS[name]
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    grouped = df.groupBy(*df.columns).agg(F.count("*").alias("_n"))
    totals = grouped.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("rows"),
        F.coalesce(F.sum(F.when(any_null, F.col("_n"))), F.lit(0)).alias("null_key"),
        (F.coalesce(F.sum("_n"), F.lit(0)) - F.count("*")).alias("repeated_rows"))
    conflicts = (grouped.groupBy(*keys).count().where("count > 1")
                 .agg(F.count("*").alias("violations"))
                 .select(F.lit("conflicting_keys").alias("check_name"), "violations"))
    if name in ITEM_COLUMN:
        missing = (df.select(F.col(ITEM_COLUMN[name]).alias("nid"))
                   .join(node_ids, "nid", "left_anti")
                   .agg(F.count("*").alias("violations")))
    else:
        missing = df.sparkSession.range(1).select(F.lit(0).alias("violations"))
    missing = missing.select(F.lit("missing_item").alias("check_name"), "violations")
    counts = totals.unpivot([], ["rows", "null_key", "repeated_rows"], "check_name",
                            "violations")
    return (counts.unionByName(conflicts).unionByName(missing)
            .select(F.lit(name).alias("table_name"), "check_name",
                    F.col("violations").cast("bigint")))


def validate_sources(sources: Sources) -> DataFrame:
    """Violation counts for the ten source tables, every check present, 0 when clean."""
    node_ids = sources.node.select("nid").distinct()
    parts = [table_checks(sources.table(name), name, node_ids) for name in SOURCE_SCHEMAS]
    return (reduce(DataFrame.unionByName, parts)
            .select("table_name", "check_name", F.col("violations").cast("bigint")))


def blocking_violations(report: DataFrame) -> list[tuple[str, str, int]]:
    """The (table, check, count) rows that must stop a migration."""
    rows = report.where(F.col("violations") > 0).collect()
    return [(r.table_name, r.check_name, r.violations) for r in rows
            if r.table_name in BLOCKING.get(r.check_name, ())]


def validate_sources_job(spark, location: str) -> DataFrame:
    """Schema and key checks of every source table, counted per table and check."""
    return validate_sources(Sources(spark, location))
