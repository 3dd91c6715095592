"""Find documents in flat token files that have no index, only an end id after each document.

Files hold ids as little-endian unsigned integers, one after the other, and read as one
sequence in the order of their paths. A document may begin in one file and end in another.
Tasks search blocks of ids for end ids on their own. A prefix scan over one summary row a
block then gives each block its place in the sequence and the end of the document before it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from ..session import materialize
from . import textarrays as ta

BLOCK_IDS = 1 << 20


def find_ends(spark: SparkSession, folder: str, end_id: int, id_bytes: int = 2,
              block_ids: int = BLOCK_IDS) -> DataFrame:
    """For each block of each file: ``path``, ``block``, ``n_ids`` and where end ids stand.

    A file is read whole by one task, so files should stay well below a task's memory. Bytes
    that don't fill an id at the end of a file are an error.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.record_batches(batches):
            for path, content in zip(batch.column("path"), batch.column("content")):
                ids = np.frombuffer(content.as_buffer(), f"<u{id_bytes}")
                for block, first in enumerate(range(0, len(ids), block_ids)):
                    own = ids[first:first + block_ids]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([path.as_py()]), pa.array([block], pa.int64()),
                         pa.array([len(own)], pa.int64()),
                         pa.array([np.flatnonzero(own == end_id)], pa.list_(pa.int64()))],
                        names=["path", "block", "n_ids", "ends"])

    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    return files.mapInArrow(search, "path string, block long, n_ids long, ends array<long>")


def token_counts(spark: SparkSession, folder: str, end_id: int, id_bytes: int = 2,
                 block_ids: int = BLOCK_IDS) -> DataFrame:
    """Each document of the sequence: ``number`` from 0, ``start``, ``n_tokens`` and ``ended``.

    ``n_tokens`` leaves out the end id, so two end ids in a row enclose an empty document. Ids
    after the last end id form a last document with ``ended`` false. Empty files add nothing.
    """
    blocks = materialize(find_ends(spark, folder, end_id, id_bytes, block_ids), "token-ends")
    last = F.element_at("ends", -1)
    summary = blocks.select("path", "block", "n_ids", F.size("ends").alias("n_ends"),
                            F.when(F.size("ends") > 0, last).alias("last"))
    # First within each file, then over one row a file.
    inside = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    across = Window.orderBy("path").rowsBetween(Window.unboundedPreceding, -1)

    def before(name: str, window: Window) -> Column:
        return F.coalesce(F.sum(name).over(window), F.lit(0))

    summary = (summary.withColumn("_ids", before("n_ids", inside))
               .withColumn("_ends", before("n_ends", inside))
               .withColumn("_last", F.max(F.col("last") + F.col("_ids")).over(inside)))
    files = (summary.groupBy("path").agg(
        F.sum("n_ids").alias("n_ids"), F.sum("n_ends").alias("n_ends"),
        F.max(F.col("last") + F.col("_ids")).alias("last"))
        .withColumn("_file_ids", before("n_ids", across))
        .withColumn("_file_ends", before("n_ends", across))
        .withColumn("_file_last", F.max(F.col("last") + F.col("_file_ids")).over(across)))
    places = (summary.join(files.select("path", "_file_ids", "_file_ends", "_file_last"), "path")
              .select("path", "block", (F.col("_file_ids") + F.col("_ids")).alias("first"),
                      (F.col("_file_ends") + F.col("_ends")).alias("before"),
                      F.coalesce(F.col("_file_ids") + F.col("_last"), "_file_last", F.lit(-1))
                      .alias("previous")))
    ended = (blocks.where(F.size("ends") > 0).join(places, ["path", "block"])
             .select("first", "before", "previous", "ends", F.posexplode("ends").alias("i", "end"))
             .select((F.col("before") + F.col("i")).alias("number"),
                     F.when(F.col("i") > 0, F.col("first") + F.get("ends", F.col("i") - 1))
                     .otherwise(F.col("previous")).alias("_from"),
                     (F.col("first") + F.col("end")).alias("_to")))
    total = files.agg(F.sum("n_ids").alias("_to"), F.sum("n_ends").alias("number"),
                      F.max(F.col("last") + F.col("_file_ids")).alias("_from"))
    rest = (total.select("number", F.coalesce("_from", F.lit(-1)).alias("_from"), "_to")
            .where("_to > _from + 1"))
    return (ended.withColumn("ended", F.lit(True))
            .unionByName(rest.withColumn("ended", F.lit(False)))
            .select(F.col("number").cast("long"), (F.col("_from") + 1).alias("start"),
                    (F.col("_to") - F.col("_from") - 1).alias("n_tokens"), "ended"))
