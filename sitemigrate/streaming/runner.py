"""Runs an item-keyed streaming job over several source tables.

All listed tables are read as one stream (each row carried as JSON with its table name),
so micro-batches are applied in order. For every batch the runner appends the new rows to
the accumulated tables, works out which items the rows touch, recomputes the derived rows
of just those items with the batch plans, and appends them to the change log with the
batch's epoch, with a marker for each of them, so that an item's older rows end there.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..sources.schemas import SOURCE_SCHEMAS, struct
from .state import AccumulatedSources, StreamState, item_bucket

# Column naming the item each source row belongs to, as a Column on that table.
ITEM_OF: dict[str, Callable[[], F.Column]] = {
    "node": lambda: F.col("nid"),
    "node_revisions": lambda: F.col("nid"),
    "term_node": lambda: F.col("nid"),
    "search_index": lambda: F.col("sid"),
    "content_field_class": lambda: F.col("nid"),
    "content_field_fields": lambda: F.col("nid"),
    "content_type_scholarship": lambda: F.col("nid"),
    "url_alias": lambda: F.when(
        F.col("src").rlike(r"^node/[0-9]+$")
        & (F.concat(F.lit("node/"), F.regexp_extract("src", r"^node/([0-9]+)$", 1).try_cast("bigint")
                    .cast("string")) == F.col("src")),
        F.regexp_extract("src", r"^node/([0-9]+)$", 1).try_cast("bigint")),
}


def source_stream(spark: SparkSession, location: str, names: Sequence[str],
                  files_per_batch: int | None = None) -> DataFrame:
    """One stream of (tbl, payload) over the listed tables' files as they arrive."""
    parts = []
    for name in names:
        reader = spark.readStream.schema(SOURCE_SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        df = reader.parquet(f"{location.rstrip('/')}/{name}.parquet*")
        parts.append(df.select(F.lit(name).alias("tbl"), F.to_json(F.struct("*")).alias("payload")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _rows_of(batch: DataFrame, name: str) -> DataFrame:
    schema = struct(SOURCE_SCHEMAS[name])
    return (batch.where(F.col("tbl") == name)
            .select(F.from_json("payload", schema).alias("r")).select("r.*"))


Derive = Callable[[AccumulatedSources, DataFrame], dict[str, DataFrame]]


def run_item_stream(spark: SparkSession, location: str, state_dir: str, names: Sequence[str],
                    derive: Derive, logs: dict[str, str], files_per_batch: int | None = None,
                    available_now: bool = True) -> StreamState:
    """Process every file available under ``location`` and keep the change logs current.

    ``derive(sources, touched)`` returns, per log name, the derived rows of the touched
    items (``touched`` has one column ``nid``); each row carries its item in ``_key``.
    ``logs`` gives each log's row schema.
    """
    state = StreamState(spark, state_dir)

    def handle(batch: DataFrame, epoch: int) -> None:
        if epoch in state.committed_epochs():
            return
        batch = batch.persist()
        present = {r.tbl for r in batch.groupBy("tbl").count().collect()}
        tables, touched_parts = {}, []
        for name in names:
            if name not in present:
                continue
            rows = _rows_of(batch, name)
            item = ITEM_OF.get(name)
            if item is not None:
                rows = rows.withColumn("_bucket", item_bucket(item()))
                touched_parts.append(rows.select(item().alias("nid")))
            else:
                rows = rows.withColumn("_bucket", F.lit(0))
            tables[name] = state.write("tables", name, rows, partition="_bucket")
        # Derived rows are computed against the tables including this batch, reading only
        # the item buckets the batch touches (a bounded list of partition values).
        written_logs = {}
        if touched_parts:
            touched = touched_parts[0]
            for part in touched_parts[1:]:
                touched = touched.unionByName(part)
            touched = touched.where(F.col("nid").isNotNull()).distinct().persist()
            buckets = [r[0] for r in touched.select(item_bucket(F.col("nid"))).distinct().collect()]
            view = _PendingSources(state, tables, buckets)
            for log_name, rows in derive(view, touched).items():
                marked = _with_deletions(rows, touched, logs[log_name], epoch)
                written_logs[log_name] = state.write("logs", log_name, marked)
            touched.unpersist()
        state.commit(epoch, tables, written_logs)
        batch.unpersist()

    query = (source_stream(spark, location, names, files_per_batch)
             .writeStream.foreachBatch(handle)
             .option("checkpointLocation", f"{state_dir.rstrip('/')}/_checkpoint"))
    query = query.trigger(availableNow=True) if available_now else query
    query.start().awaitTermination()
    return state


def _with_deletions(rows: DataFrame, touched: DataFrame, schema: str, epoch: int) -> DataFrame:
    """The derived rows, and for every touched item a marker that ends its older rows.

    The marker is written whether or not the item still has rows, so they are derived once.
    """
    fields = struct(schema).fields
    live = rows.select(*[f.name for f in fields], "_key", F.lit(True).alias("_live"))
    ends = touched.select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in fields],
                          F.col("nid").alias("_key"), F.lit(False).alias("_live"))
    return live.unionByName(ends).withColumn("_epoch", F.lit(epoch).cast("bigint"))


class _PendingSources(AccumulatedSources):
    """Accumulated tables plus this batch's uncommitted folders, item tables cut to the
    touched buckets."""

    def __init__(self, state: StreamState, pending: dict[str, str], buckets: list[int]):
        super().__init__(state)
        self._pending = pending
        self._buckets = buckets

    def table(self, name: str) -> DataFrame:
        keep = self._buckets if name in ITEM_OF else None
        return self._state.table(name, SOURCE_SCHEMAS[name], extra=self._pending.get(name),
                                 buckets=keep)


__all__ = ["run_item_stream", "source_stream"]
