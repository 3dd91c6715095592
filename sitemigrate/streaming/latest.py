"""Latest revisions over a stream, with one number of state per item.

The state store remembers the largest revision seen of each item. Rows of an older revision
are dropped as they arrive, the others are appended to one table. So a micro-batch never reads
the rows of earlier ones, however long the stream has run, and reading the result is one scan.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ..operators.revisions import latest_rows
from ..session import scratch_path
from ..sources.schemas import SOURCE_SCHEMAS, struct

PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


# Items are dealt into this many groups, each with its items' largest versions as its state.
GROUPS = 4096


def newest_only(item: str, version: str, columns: list[str]) -> Callable:
    """Lets a row through if no later version of its item has been seen."""
    def handle(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        items, versions = (np.frombuffer(x, "<i8") for x in (state.get if state.exists else (b"", b"")))
        newest = pd.Series(versions, index=items)
        for part in parts:
            newest = pd.concat([newest, part.groupby(item)[version].max()]).groupby(level=0).max()
            current = part[version].to_numpy() == newest.loc[part[item]].to_numpy()
            if current.any():
                yield part.loc[current, columns]
        state.update((newest.index.to_numpy("<i8").tobytes(), newest.to_numpy("<i8").tobytes()))

    return handle


def keep_latest(stream: DataFrame, key: str, version: str) -> DataFrame:
    """Rows of ``stream`` that are no older than what has arrived of their key so far.

    Rows without a key or version are dropped. The largest version's rows all pass, so the
    latest rows of what has passed are the latest rows of the whole stream. Keys are handled in
    groups, as a call for each key takes far longer than its rows do.
    """
    known = stream.where(f"{key} IS NOT NULL AND {version} IS NOT NULL")
    return (known.withColumn("_group", F.pmod(F.xxhash64(key), F.lit(GROUPS))).groupBy("_group")
            .applyInPandasWithState(
                newest_only(key, version, stream.columns), outputStructType=stream.schema,
                stateStructType="items binary, newest binary", outputMode="append",
                timeoutConf=GroupStateTimeout.NoTimeout))


def stream_latest_revision(spark: SparkSession, location: str, state_dir: str | None = None,
                           files_per_batch: int | None = None) -> DataFrame:
    """Every class-field row at its item's largest revision, kept current as rows arrive."""
    folder = state_dir or scratch_path(spark, "stream-latest")
    schema = SOURCE_SCHEMAS["content_field_class"]
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    rows = reader.parquet(f"{location.rstrip('/')}/content_field_class.parquet*")
    before = spark.conf.get(PROVIDER)
    spark.conf.set(PROVIDER, ROCKSDB)
    try:
        (keep_latest(rows, "nid", "vid").writeStream.format("parquet").outputMode("append")
         .option("path", f"{folder}/rows").option("checkpointLocation", f"{folder}/_checkpoint")
         .trigger(availableNow=True).start().awaitTermination())
    finally:
        spark.conf.set(PROVIDER, before)
    kept = spark.read.schema(struct(schema)).parquet(f"{folder}/rows")
    return latest_rows(kept, "nid", "vid")
