"""Durable state for streaming jobs: accumulated source rows and a keyed change log.

Both live under one state folder on shared storage and are only ever appended to. Each
micro-batch writes into folders of its own and then records them, with its epoch, in the
folder's event log; a batch whose epoch is already recorded is skipped, so a batch replayed
after a restart changes nothing, and a batch that failed half-way is never read.
"""

from __future__ import annotations

import json
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..operators.revisions import latest_rows
from ..sources.publish import TargetStore
from ..sources.schemas import SOURCE_SCHEMAS, struct
from ..sources.tables import Sources

BUCKETS = 64


def item_bucket(col: F.Column) -> F.Column:
    """Hash bucket of an item id; accumulated tables are partitioned by it."""
    return F.pmod(F.xxhash64(col), F.lit(BUCKETS))


class StreamState:
    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")
        self.store = TargetStore(spark, self.location)

    def committed_epochs(self) -> set[int]:
        return {int(json.loads(e.detail)["epoch"]) for e in self.store.events()
                if e.event == "epoch"}

    def _paths(self, kind: str) -> dict[str, list[str]]:
        out: dict[str, list[str]] = {}
        for e in self.store.events():
            if e.event == "epoch":
                for name, path in json.loads(e.detail).get(kind, {}).items():
                    out.setdefault(name, []).append(path)
        return out

    def write(self, kind: str, name: str, df: DataFrame, partition: str | None = None) -> str:
        path = f"{self.location}/{kind}/{name}/{uuid.uuid4().hex}"
        writer = df.write
        if partition:
            writer = writer.partitionBy(partition)
        writer.parquet(path)
        return path

    def commit(self, epoch: int, tables: dict[str, str], logs: dict[str, str]) -> None:
        self.store._append(f"epoch-{epoch}", "epoch",
                           detail={"epoch": epoch, "tables": tables, "logs": logs})

    def table(self, name: str, schema: str, extra: str | None = None,
              buckets: list[int] | None = None) -> DataFrame:
        """Accumulated rows of a source table; ``extra`` adds an uncommitted folder and
        ``buckets`` keeps only those item buckets (pruned at the partition level)."""
        paths = self._paths("tables").get(name, []) + ([extra] if extra else [])
        cols = [f.name for f in struct(schema).fields]
        if not paths:
            return self.spark.createDataFrame([], schema)
        parts = []
        for path in paths:
            df = self.spark.read.parquet(path)
            if buckets is not None:
                df = df.where(F.col("_bucket").isin(buckets))
            parts.append(df.select(*cols))
        return reduce(DataFrame.unionByName, parts)

    def log(self, name: str, schema: str) -> DataFrame:
        paths = self._paths("logs").get(name, [])
        if not paths:
            return self.spark.createDataFrame(
                [], f"{schema}, _key bigint, _live boolean, _epoch bigint")
        return reduce(DataFrame.unionByName, [self.spark.read.parquet(p) for p in paths])

    def current(self, name: str, schema: str) -> DataFrame:
        """Rows of each key from the newest epoch that touched it, deletions dropped."""
        rows = self.log(name, schema)
        newest = latest_rows(rows, "_key", "_epoch")
        return newest.where(F.col("_live")).drop("_epoch", "_key", "_live")


class AccumulatedSources(Sources):
    """The source rows that have arrived so far, read like the batch sources."""

    def __init__(self, state: StreamState):
        super().__init__(state.spark, state.location)
        self._state = state

    def table(self, name: str) -> DataFrame:
        return self._state.table(name, SOURCE_SCHEMAS[name])

    def __getattribute__(self, name):
        if name in SOURCE_SCHEMAS:
            return object.__getattribute__(self, "table")(name)
        return object.__getattribute__(self, name)
