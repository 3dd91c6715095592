"""Near-duplicate documents by a Hamming join of min-hash signatures.

A document's signature is 40 min-hash values, cut to 16 bits, in 8 chunks of 5. Two signatures
that differ in at most 15 values have, by the pigeonhole principle, a chunk with at most one
difference. Each chunk therefore gives a key for each value it may leave out, and such pairs
always share a key. Pairs at similarity 0.8 share one with probability 0.99997.

Documents with the same shingles count as one. Links are confirmed on full shingle sets in two
steps that never list the pairs of a group. First all documents of a key are compared with one
of them. What that leaves apart is compared within tiles of bounded size, as arrays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from ..operators.graph import connected_components
from ..session import materialize
from . import textarrays as ta

CHUNKS, CHUNK_VALUES = 8, 5
VALUE_BITS = 16
# Documents compared at once in the second step, and rows of their matrix worked on at once.
TILE = 1500
STRIP = 128
# Bits of the map that finds wanted documents without a shuffle of all texts; 8 MB in all.
FILTER_BITS = 1 << 26

_SEEDS = np.random.default_rng(7).integers(1, 1 << 63, size=CHUNKS * CHUNK_VALUES,
                                           dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_ALONE = np.uint64(0xA5A5A5A5A5A5A5A5)


def shingle_sets(texts: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of ``size`` words in a row for each text, and the bounds of each set.

    A text of fewer words has one shingle, all its words. Letters A-Z count as a-z.
    """
    words = ta.Words(texts)
    text_of, n = words.text_of, len(words.hashes) - size + 1
    hashes, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    if n > 0:
        whole = np.flatnonzero(text_of[:n] == text_of[size - 1:])
        hashes.append(ta.join_hashes(*(words.hashes[i:i + n] for i in range(size)))[whole])
        owners.append(text_of[whole])
    short = np.flatnonzero((words.counts > 0) & (words.counts < size))
    for text in short:
        own = words.hashes[words.bounds[text]:words.bounds[text + 1]]
        hashes.append(ta.join_hashes(_ALONE + own[:1], *(own[i:i + 1] for i in range(1, len(own)))))
        owners.append(np.array([text]))
    return ta.distinct_per_text(np.concatenate(owners), np.concatenate(hashes), len(texts))


def signature_keys(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Keys of each non-empty set (sets x 40); see the module's text."""
    starts = bounds[:-1][np.diff(bounds) > 0]
    drop = np.uint64(64 - VALUE_BITS)
    least = [np.minimum.reduceat(ta.mix(values * seed), starts) >> drop for seed in _SEEDS]
    keys = []
    for chunk in range(CHUNKS):
        own = least[chunk * CHUNK_VALUES:(chunk + 1) * CHUNK_VALUES]
        for out in range(CHUNK_VALUES):
            mark = np.full(len(starts), chunk * CHUNK_VALUES + out + 1, dtype=np.uint64)
            keys.append(ta.join_hashes(mark, *(v for i, v in enumerate(own) if i != out)))
    return np.stack(keys, axis=1).view(np.int64)


def _set_names(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One hash for each whole set; 0 for an empty one."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(ta.mix(values), out=sums[1:])
    sizes = np.diff(bounds).astype(np.uint64)
    names = ta.mix(sums[bounds[1:]] - sums[bounds[:-1]] + sizes * _ALONE).view(np.int64)
    return np.where(sizes > 0, names, 0)


def _sketch(docs: DataFrame, size: int) -> DataFrame:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.record_batches(batches):
            for first, texts in ta.chunked(batch.column("text")):
                values, bounds = shingle_sets(texts, size)
                keys = np.zeros((len(texts), len(_SEEDS)), dtype=np.int64)
                if len(values):
                    keys[np.diff(bounds) > 0] = signature_keys(values, bounds)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(first, len(texts)) for c in ("doc_id", "text_hash")),
                     pa.array(np.diff(bounds)), pa.array(_set_names(values, bounds)),
                     pa.FixedSizeListArray.from_arrays(keys.reshape(-1), len(_SEEDS))
                     .cast(pa.list_(pa.int64()))],
                    names=["doc_id", "text_hash", "n_shingles", "set", "keys"])

    return docs.withColumn("text_hash", F.xxhash64("text")).mapInArrow(
        sketch, "doc_id long, text_hash long, n_shingles long, set long, keys array<long>")


def likely_among(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """All rows of ``docs`` with a ``doc_id`` in ``wanted``, and few others.

    Hashed ids are looked up in a bitmap of fixed size that every task has, so no text is shuffled.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    bucket, bit = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
    bits = wanted.groupBy(bucket.alias("_bucket")).agg(F.bitmap_construct_agg(bit).alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10)
    return (docs.withColumn("_bucket", bucket).join(F.broadcast(bits), "_bucket")
            .where(F.getbit(byte.cast("int"), (bit % 8).cast("int")) == 1).select(docs.columns))


def _full_texts(docs: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """``set`` and a text that has its shingles, for each wanted (doc_id, set).

    A packed text takes about a third of the room of its shingles, so texts are what travels;
    tasks that compare sets take the shingles from them anew.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.record_batches(batches):
            for _, texts in ta.chunked(batch.column("text")):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(_set_names(*shingle_sets(texts, size))),
                     pa.array([pack_text(t) for t in texts], pa.binary())], names=["set", "packed"])

    return (likely_among(docs, wanted).select("text").mapInArrow(pack, "set long, packed binary")
            .join(wanted.select("set").distinct(), "set", "left_semi")
            .dropDuplicates(["set"]))


def pack_text(text: bytes) -> bytes:
    return len(text).to_bytes(8, "little") + pa.compress(text, "zstd", asbytes=True)


def unpack_text(data: bytes) -> bytes:
    return pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)


def _sets_of(packed: pa.Array | pa.ChunkedArray, size: int) -> Iterator[np.ndarray]:
    """The shingles of each packed text, from about half a megabyte of text at a time."""
    part: list[bytes] = []
    held = 0
    for i, data in enumerate(packed, 1):
        part.append(unpack_text(data.as_py()))
        held += len(part[-1])
        if i == len(packed) or held > ta.CHUNK_BYTES:
            values, bounds = shingle_sets(part, size)
            yield from (values[a:b] for a, b in zip(bounds, bounds[1:]))
            part, held = [], 0


def _similar(common: np.ndarray, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    return 100 * common >= percent * (a + b - common)


def _confirm(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.record_batches(batches):
            keep = []
            for left, right in zip(*(_sets_of(batch.column(c), size) for c in ("left", "right"))):
                both = np.sort(np.concatenate((left, right)))
                common = np.count_nonzero(both[1:] == both[:-1])
                keep.append(bool(_similar(common, len(left), len(right), percent)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(c).filter(pa.array(keep)) for c in ("a", "b")], names=["a", "b"])

    return (pairs.join(texts.select(F.col("set").alias("a"), F.col("packed").alias("left")), "a")
            .join(texts.select(F.col("set").alias("b"), F.col("packed").alias("right")), "b")
            .select("a", "b", "left", "right").mapInArrow(compare, "a long, b long"))


def link_tile(groups: np.ndarray, sets: list[np.ndarray], percent: int
              ) -> list[tuple[int, int]]:
    """Pairs of different groups that any two similar sets connect.

    Counts shared shingles of all pairs at once, as products of 0/1 matrices. All else is done in
    strips of rows, as only the counts need room for all pairs.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    shingles, column, times = np.unique(np.concatenate(sets), return_inverse=True,
                                        return_counts=True)
    shared = np.cumsum(times > 1) - 1
    used = times[column] > 1
    owner, column = owner[used], shared[column[used]]
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    strips = [slice(top, top + STRIP) for top in range(0, len(sets), STRIP)]
    width = 2048
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, (first, first + width))
        held = np.zeros((len(sets), width), dtype=np.float32)
        held[owner[a:b], column[a:b] - first] = 1
        for strip in strips:
            common[strip] += held[strip] @ held.T
    links: set[tuple[int, int]] = set()
    for strip in strips:
        linked = _similar(np.rint(common[strip]).astype(np.int64), sizes[strip, None], sizes, percent)
        left, right = np.nonzero(linked & (groups[strip, None] < groups))
        links.update(zip(groups[strip][left].tolist(), groups[right].tolist()))
    return sorted(links)


def _link_rest(open_: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) between the components that share a key, beyond those of the first step.

    ``open_`` has the sets (``set``, ``component``) of each key. In every key, the sets outside
    its largest component are gathered round that component, which puts each pair that shares a
    key into one group. Groups are cut into tiles, and each pair of tiles is compared at once.
    """
    sizes = open_.groupBy("key", "component").agg(F.count("*").alias("n"))
    homes = (sizes.groupBy("key").agg(F.max_by("component", F.struct("n", "component"))
                                      .alias("home"), F.count("*").alias("components"))
             .where("components > 1").select("key", "home"))
    members = materialize(open_.join(homes, "key").select("home", "set", "component").distinct(),
                          "near-members")
    # Few homes need more than one tile, so the join to them need not gather a home's members.
    tiles = (members.groupBy("home").agg(F.count("*").alias("_n")).where(F.col("_n") > TILE)
             .select("home", F.ceil(F.col("_n") / TILE).cast("int").alias("tiles")))
    placed = (members.join(tiles, "home", "left")
              .withColumn("tiles", F.coalesce("tiles", F.lit(1)))
              .withColumn("_own", F.pmod(F.xxhash64("set"), F.col("tiles")).cast("int"))
              .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
              .select("home", F.least("_own", "_other").alias("i"),
                      F.greatest("_own", "_other").alias("j"), "set", "component"))

    def compare(table: pa.Table) -> pa.Table:
        groups = table.column("component").to_numpy()
        links = link_tile(groups, list(_sets_of(table.column("packed"), size)), percent)
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()),
                         "b": pa.array([b for _, b in links], pa.int64())})

    return placed.join(texts, "set").groupBy("home", "i", "j").applyInArrow(
        compare, "a long, b long")


def group_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by a similarity of at least ``percent`` of their shingles.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in the group. As
    rows that share an id may hold different texts, ``text_hash`` (xxhash64 of the text) and
    ``group_id`` (null for a text without words) tell these and their groups apart.
    Repeated rows and texts share a group. A text without words, or null, is a group of its
    own, and so is a row without an id, whose ``component_id`` is null.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.col("text").cast("string").alias("text"))
    rows = materialize(_sketch(docs, words), "near-sketches")
    distinct = materialize(
        rows.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("set")
        .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"),
             F.first("keys").alias("keys")), "near-distinct")
    # Dealt out by key once, both to find the pivots and to join them.
    keyed = distinct.select("set", F.explode("keys").alias("key")).repartition("key")
    pivots = (keyed.groupBy("key").agg(F.min("set").alias("pivot"), F.count("*").alias("_n"))
              .where("_n > 1").drop("_n"))
    shared = materialize(keyed.join(pivots, "key"), "near-shared")
    sizes = materialize(distinct.select("set", "doc_id", "n")
                        .join(shared.select("set").distinct(), "set", "left_semi"), "near-sizes")
    texts = materialize(_full_texts(docs, sizes, words), "near-texts")

    pairs = (shared.where("set <> pivot").select("pivot", "set").distinct()
             .join(sizes.select("set", "n"), "set")
             .join(sizes.select(F.col("set").alias("pivot"), F.col("n").alias("_n")), "pivot")
             .where(100 * F.least("n", "_n") >= percent * F.greatest("n", "_n"))
             .select(F.col("pivot").alias("a"), F.col("set").alias("b")))
    links = _confirm(pairs, texts, words, percent)
    first = connected_components(links).select(F.col("node").alias("set"), "component")
    named = shared.select("key", "set").join(first, "set", "left").select(
        "key", "set", F.coalesce("component", "set").alias("component"))
    second = connected_components(_link_rest(named, texts, words, percent)).select(
        F.col("node").alias("component"), F.col("component").alias("_group"))
    groups = (distinct.select("set", "doc_id").join(first, "set", "left")
              .withColumn("component", F.coalesce("component", "set"))
              .join(second, "component", "left")
              .select("set", "doc_id", F.coalesce("_group", "component").alias("_group")))
    groups = materialize(groups, "near-groups")
    lowest = groups.groupBy("_group").agg(F.min("doc_id").alias("component_id"))
    found = groups.join(lowest, "_group").select("set", "component_id",
                                                 F.col("_group").alias("group_id"))
    return (rows.select("doc_id", "text_hash", "n_shingles", "set").join(found, "set", "left")
            .select("doc_id", "text_hash", "n_shingles", "group_id",
                    F.when(F.col("doc_id").isNotNull(),
                           F.coalesce("component_id", "doc_id")).alias("component_id")))


def documents_near_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Group of near copies of every document, on pairs of words, and the one to keep."""
    found = group_near_duplicates(spark.read.parquet(f"{location}/documents.parquet"), words=2)
    return found.select("doc_id", "n_shingles", "component_id",
                        (F.col("doc_id") == F.col("component_id")).alias("kept"))
