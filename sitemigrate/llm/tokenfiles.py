"""Token files of patched frame-of-reference blocks.

Ids are stored in blocks of 256. Each block subtracts its minimum and packs the rest at a
bit width that most values fit; the few that don't are kept in an exception list. A segment
holds the blocks of some whole documents with an index of where each block starts, so a
reader can decode one block without those before it. Segments are rows of Parquet files in
ascending document order.

Layout of a segment's ``data`` (little-endian), for n ids in b blocks:
    n, b, number of exceptions                 3 x uint32
    start of each block in packed words        (b + 1) x uint32
    start of each block's exceptions           (b + 1) x uint32
    minimum of each block                      b x uint32
    packed words, 4 x width words a block      uint64
    exception values less the minimum          uint32
    exception positions in their block         uint8
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ..session import scratch_path
from . import textarrays as ta
from .tokens import encoder

BLOCK = 256
# Share of a block's values that its bit width must hold.
FIT = 0.97
END_ID = 1


def _pack(values: np.ndarray, width: int) -> np.ndarray:
    """Values of some blocks (blocks x 256) as words: each 64 values fill ``width`` words."""
    lanes = np.ascontiguousarray(values.reshape(-1, 64).T)
    words = np.zeros((width, lanes.shape[1]), dtype=np.uint64)
    for i in range(64):
        word, bit = divmod(i * width, 64)
        words[word] |= lanes[i] << np.uint64(bit)
        if bit + width > 64:
            words[word + 1] |= lanes[i] >> np.uint64(64 - bit)
    return words.T.reshape(len(values), 4 * width)


def _unpack(words: np.ndarray, width: int) -> np.ndarray:
    """The reverse of _pack."""
    columns = np.ascontiguousarray(words.reshape(-1, width).T)
    lanes = np.empty((64, columns.shape[1]), dtype=np.uint64)
    for i in range(64):
        word, bit = divmod(i * width, 64)
        lanes[i] = columns[word] >> np.uint64(bit)
        if bit + width > 64:
            lanes[i] |= columns[word + 1] << np.uint64(64 - bit)
    lanes &= np.uint64((1 << width) - 1)
    return lanes.T.reshape(len(words), BLOCK)


def encode_ids(ids: np.ndarray, fit: float = FIT) -> bytes:
    """A segment's data for unsigned 32-bit ids."""
    n, blocks = len(ids), -(-len(ids) // BLOCK)
    padded = np.empty(blocks * BLOCK, dtype=np.uint32)
    padded[:n] = ids
    if n:
        padded[n:] = ids[-1]
    table = padded.reshape(blocks, BLOCK)
    lowest = table.min(axis=1) if blocks else np.zeros(0, dtype=np.uint32)
    rest = (table - lowest[:, None]).astype(np.uint64)
    at = min(BLOCK - 1, int(fit * BLOCK))
    limits = np.partition(rest, at, axis=1)[:, at] if blocks else lowest
    widths = np.ceil(np.log2(limits.astype(float) + 1)).astype(np.int64)
    block, place = np.nonzero(rest >> widths.astype(np.uint64)[:, None])
    patches = rest[block, place].astype(np.uint32)
    rest[block, place] = 0
    starts = np.concatenate(([0], np.cumsum(4 * widths)))
    packed = np.zeros(starts[-1], dtype=np.uint64)
    for width in np.unique(widths[widths > 0]):
        same = np.flatnonzero(widths == width)
        packed[starts[same][:, None] + np.arange(4 * width)] = _pack(rest[same], int(width))
    patch_starts = np.searchsorted(block, np.arange(blocks + 1))
    return b"".join(part.tobytes() for part in (
        np.array([n, blocks, len(patches)], dtype="<u4"), starts.astype("<u4"),
        patch_starts.astype("<u4"), lowest.astype("<u4"), packed.astype("<u8"),
        patches.astype("<u4"), place.astype(np.uint8)))


def decode_ids(data: bytes, first: int = 0, last: int | None = None) -> np.ndarray:
    """Ids of a segment, or of its blocks from ``first`` up to ``last`` only."""
    n, blocks, patches = np.frombuffer(data, "<u4", 3).tolist()
    at = 12

    def section(kind: str, count: int) -> np.ndarray:
        nonlocal at
        found = np.frombuffer(data, kind, count, at)
        at += found.nbytes
        return found

    starts, patch_starts = section("<u4", blocks + 1), section("<u4", blocks + 1)
    lowest, packed = section("<u4", blocks), section("<u8", int(starts[-1]))
    values, places = section("<u4", patches), section("u1", patches)
    first, last = min(first, blocks), blocks if last is None else min(last, blocks)
    widths = np.diff(starts)[first:last] // 4
    rest = np.zeros((len(widths), BLOCK), dtype=np.uint64)
    for width in np.unique(widths[widths > 0]).tolist():
        same = np.flatnonzero(widths == width)
        rest[same] = _unpack(packed[starts[first + same].astype(np.int64)[:, None]
                                    + np.arange(4 * width)], width)
    listed = slice(int(patch_starts[first]), int(patch_starts[last]))
    block = np.repeat(np.arange(len(widths)), np.diff(patch_starts[first:last + 1]))
    rest[block, places[listed]] = values[listed]
    ids = (rest + lowest[first:last, None]).astype(np.uint32).reshape(-1)
    return ids[:n - first * BLOCK]


SEGMENT = "part int, before long, n_ids long, doc_ids binary, lengths binary, data binary"


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str,
                      end_id: int = END_ID) -> None:
    """Encode ``text`` of every row and write segments in ascending ``doc_id`` order.

    A null text is empty and holds the end id only. A null id comes first and is kept as the
    lowest integer. Repeated rows are written each. ``folder`` must not exist.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        words = encoder(tokenizer_file)
        for batch in ta.record_batches(batches):
            names = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for first, texts in ta.chunked(batch.column("text")):
                ids, bounds = words.encode(texts)
                all_ids = np.insert(ids, bounds[1:], end_id)
                yield pa.RecordBatch.from_arrays([
                    pa.array([part], pa.int32()), pa.array([before], pa.int64()),
                    pa.array([len(all_ids)], pa.int64()),
                    pa.array([names[first:first + len(texts)].astype("<i8").tobytes()]),
                    pa.array([(np.diff(bounds) + 1).astype("<u4").tobytes()]),
                    pa.array([encode_ids(all_ids)])],
                    names=["part", "before", "n_ids", "doc_ids", "lengths", "data"])
                before += len(all_ids)

    lowest = F.lit(-(1 << 63)).cast("long")
    (docs.select(F.coalesce(F.col("doc_id").cast("long"), lowest).alias("doc_id"),
                 F.col("text").cast("string").alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(encode, SEGMENT).write.parquet(folder))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Segments of a folder with ``start``, the number of ids in all segments before.

    A segment knows the ids before it in its part, so only one row a part is added up and sent
    to all tasks. There are as many parts as tasks that wrote the files.
    """
    segments = spark.read.schema(SEGMENT).parquet(folder)
    parts = segments.groupBy("part").agg(F.sum("n_ids").alias("_ids")).select(
        "part", (F.sum("_ids").over(Window.orderBy("part")) - F.col("_ids")).alias("_first"))
    return (segments.join(F.broadcast(parts), "part")
            .withColumn("start", F.col("_first") + F.col("before")).drop("_first"))


def token_checksums(segments: DataFrame) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and the CRC-32 of each document's decoded ids."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.record_batches(batches):
            for row in range(batch.num_rows):
                start, names, lengths, data = (
                    batch.column(c)[row].as_py() for c in ("start", "doc_ids", "lengths", "data"))
                lengths = np.frombuffer(lengths, "<u4").astype(np.int64)
                ids = memoryview(decode_ids(data).astype("<u4").tobytes())
                bounds = np.concatenate(([0], np.cumsum(lengths)))
                sums = [zlib.crc32(ids[4 * a:4 * b]) for a, b in zip(bounds, bounds[1:])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.frombuffer(names, "<i8")), pa.array(start + bounds[:-1]),
                     pa.array(lengths), pa.array(sums, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return segments.select("start", "doc_ids", "lengths", "data").mapInArrow(
        decode, "doc_id long, start long, n_tokens long, ids_crc32 long")


def default_tokenizer() -> str:
    """The word-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def documents_token_files(spark: SparkSession, location: str) -> DataFrame:
    """Write all documents as token files and report each one as read back from them."""
    return tokens_of(spark, spark.read.parquet(f"{location}/documents.parquet"))


def tokens_of(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Write token files of ``docs`` to the shared folder and read every document back."""
    folder = scratch_path(spark, "token-files")
    write_token_files(docs, folder, default_tokenizer())
    return token_checksums(read_token_files(spark, folder))
