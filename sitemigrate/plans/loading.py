"""The migrated site as files of SQL statements, for hosts that a job cannot reach."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..session import materialize, scratch_path
from ..sources.schemas import TARGET_ORDER
from .site import plan

# What stands in a quoted text for characters that would end it or its line; backslash first.
ESCAPES = (("\\", "\\\\"), ("'", "\\'"), ("\n", "\\n"), ("\r", "\\r"), ("\0", "\\0"))
# The new site's database has no such column in these tables.
LEFT_OUT = {"terms": "taxonomy", "term_relationships": "taxonomy"}


def literal(name: str, kind: str) -> Column:
    """A column's values as SQL: plain numbers, quoted datetimes and texts, or NULL."""
    text = F.col(name).cast("string")
    if kind == "string":
        for char, escape in ESCAPES:
            text = F.replace(text, F.lit(char), F.lit(escape))
    if kind != "bigint":
        text = F.concat(F.lit("'"), text, F.lit("'"))
    return F.coalesce(text, F.lit("NULL"))


def inserts(rows: DataFrame, target: str, prefix: str = "") -> DataFrame:
    """(target, statement): one INSERT on one line for each row."""
    rows = rows.drop(LEFT_OUT.get(target, ""))
    values = F.concat_ws(", ", *(literal(name, kind) for name, kind in rows.dtypes))
    start = f"INSERT INTO {prefix}{target} ({', '.join(rows.columns)}) VALUES ("
    return rows.select(F.lit(target).alias("target"),
                       F.concat(F.lit(start), values, F.lit(");")).alias("statement"))


def write_load_files(spark: SparkSession, location: str, path: str | None = None,
                     prefix: str = "") -> DataFrame:
    """Statements that load the migrated site into its database, written as text files.

    The files under ``path`` (default: a new folder under the shared one) are to be loaded in
    the order of their names: the first empties all tables, the others fill them.
    """
    site = plan(spark, location)
    loaded = {"posts": site.posts, "postmeta": site.postmeta, "terms": site.terms,
              "term_taxonomy": site.term_taxonomy,
              "term_relationships": site.links.select("object_id", "term_taxonomy_id")}
    filling = materialize(reduce(DataFrame.unionByName, (
        inserts(rows, target, prefix) for target, rows in loaded.items())), "load-statements")
    emptying = spark.createDataFrame([(t, f"TRUNCATE TABLE {prefix}{t};") for t in TARGET_ORDER],
                                     filling.schema)
    # Files are numbered by partition, and a union keeps the order of its parts.
    statements = emptying.coalesce(1).unionByName(filling)
    statements.select("statement").write.text(path or scratch_path(spark, "load-files"), lineSep="\n")
    return statements
