"""Reading source tables with declared schemas.

A table is read from ``<location>/<name>.parquet``. The file's own schema is checked against
the declared one before any data is read: a missing column or a different type fails the
run. Only declared columns are selected, so Catalyst prunes the scan to the columns each
plan uses and pushes filters into the Parquet reader.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from .schemas import SOURCE_SCHEMAS, struct


class SchemaMismatch(ValueError):
    """A source table lacks a declared column or stores it with another type."""


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def check_schema(df: DataFrame, declared: str, name: str) -> None:
    found = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for f in struct(declared).fields:
        if f.name not in found:
            problems.append(f"missing column {f.name}")
        elif found[f.name] != f.dataType:
            problems.append(f"{f.name} is {found[f.name].simpleString()}, "
                            f"expected {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def read_table(spark: SparkSession, location: str, name: str,
               schema: str | None = None) -> DataFrame:
    """Read one table, verify it against its declared schema and keep the declared columns."""
    declared = schema or SOURCE_SCHEMAS[name]
    df = spark.read.parquet(table_path(location, name))
    check_schema(df, declared, name)
    return df.select(*[f.name for f in struct(declared).fields])


class Sources:
    """The ten source tables of one site, read lazily and once per instance."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def check_all(self) -> None:
        """Read every table's footer and fail on the first schema mismatch."""
        for name in SOURCE_SCHEMAS:
            self.table(name)

    @cached_property
    def node(self) -> DataFrame:
        return read_table(self.spark, self.location, "node")

    @cached_property
    def node_revisions(self) -> DataFrame:
        return read_table(self.spark, self.location, "node_revisions")

    @cached_property
    def url_alias(self) -> DataFrame:
        return read_table(self.spark, self.location, "url_alias")

    @cached_property
    def term_data(self) -> DataFrame:
        return read_table(self.spark, self.location, "term_data")

    @cached_property
    def term_hierarchy(self) -> DataFrame:
        return read_table(self.spark, self.location, "term_hierarchy")

    @cached_property
    def term_node(self) -> DataFrame:
        return read_table(self.spark, self.location, "term_node")

    @cached_property
    def search_index(self) -> DataFrame:
        return read_table(self.spark, self.location, "search_index")

    @cached_property
    def content_field_class(self) -> DataFrame:
        return read_table(self.spark, self.location, "content_field_class")

    @cached_property
    def content_field_fields(self) -> DataFrame:
        return read_table(self.spark, self.location, "content_field_fields")

    @cached_property
    def content_type_scholarship(self) -> DataFrame:
        return read_table(self.spark, self.location, "content_type_scholarship")
