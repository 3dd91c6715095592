"""Find and cut out passages of benchmark items that leaked into a corpus.

Every task indexes its shard of the corpus and searches all item phrases in it. Words that
no item holds can't be part of a match. They become breaks in the indexed sequence, and runs
shorter than the shortest phrase are left out, so the index covers whole texts yet stays a
small part of their size.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from . import textarrays as ta
from .fmindex import FMIndex

# Items are sent to every task. A larger set of items is an error.
MAX_ITEM_BYTES = 64 << 20
SHARD_BYTES = 8 << 20

# Words are runs of letters, digits and all characters beyond ASCII, with A-Z as a-z.
_FOLDED = bytes(b + 32 if 0x41 <= b <= 0x5A else
                b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20
                for b in range(256))
_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


@dataclass
class Phrases:
    """Item phrases as word numbers, grouped by length, with the items that hold each."""

    numbers: dict[bytes, int]
    by_length: dict[int, tuple[np.ndarray, list[list[str]]]]

    @classmethod
    def of(cls, items: list[tuple[str, bytes]], window: int) -> Phrases:
        numbers: dict[bytes, int] = {}
        held: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            words = [numbers.setdefault(w, len(numbers) + 1)
                     for w in text.translate(_FOLDED).split()]
            size = min(window, len(words))
            for i in range(len(words) - size + 1 if size else 0):
                held.setdefault(tuple(words[i:i + size]), set()).add(item)
        by_length = {}
        for size in sorted({len(p) for p in held}):
            own = [p for p in held if len(p) == size]
            by_length[size] = (np.array(own, dtype=np.int64), [sorted(held[p]) for p in own])
        return cls(numbers, by_length)


def find_in_shard(texts: list[bytes], phrases: Phrases
                  ) -> tuple[np.ndarray, np.ndarray, list[set[str]]]:
    """Word bounds of each text, a flag per word that a phrase covers, and items per text."""
    numbers: list[int] = []
    bounds, number = [0], phrases.numbers
    for text in texts:
        numbers += [number.get(w, 0) for w in text.translate(_FOLDED).split()]
        bounds.append(len(numbers))
    symbols, bounds = np.array(numbers, dtype=np.int64), np.array(bounds)
    hit, items = np.zeros(len(symbols), dtype=bool), [set() for _ in texts]
    if not phrases.by_length or not len(symbols):
        return bounds, hit, items
    # Runs of known words within a text; a break goes after each.
    known = np.concatenate(([0], symbols != 0, [0])).astype(np.int8)
    starts, ends = np.flatnonzero(np.diff(known) == 1), np.flatnonzero(np.diff(known) == -1)
    inner = bounds[1:-1]
    inner = inner[(inner > 0) & (inner < len(symbols))]
    inner = np.unique(inner[(symbols[inner - 1] != 0) & (symbols[inner] != 0)])
    starts, ends = np.sort(np.concatenate((starts, inner))), np.sort(np.concatenate((ends, inner)))
    long = ends - starts >= min(phrases.by_length)
    starts, sizes = starts[long], (ends - starts)[long]
    if not len(starts):
        return bounds, hit, items
    at = np.concatenate(([0], np.cumsum(sizes + 1)))
    place = np.repeat(starts - at[:-1], sizes + 1) + np.arange(at[-1])
    sequence = symbols[np.minimum(place, len(symbols) - 1)]
    sequence[at[1:] - 1] = 0

    index = FMIndex(sequence, len(number))
    cover = np.zeros(len(symbols) + 1, dtype=np.int64)
    for size, (rows, holders) in phrases.by_length.items():
        low, high = index.search(rows)
        found = np.flatnonzero(high > low)
        counts = (high - low)[found]
        first = np.concatenate(([0], np.cumsum(counts)))
        suffixes = np.repeat(low[found] - first[:-1], counts) + np.arange(first[-1])
        words = place[index.locate(suffixes)]
        np.add.at(cover, words, 1)
        np.add.at(cover, words + size, -1)
        text_of = np.searchsorted(bounds, words, side="right") - 1
        pairs = np.unique(np.stack((text_of, np.repeat(found, counts))), axis=1)
        for text, phrase in pairs.T.tolist():
            items[text].update(holders[phrase])
    return bounds, np.cumsum(cover)[:-1] > 0, items


def _without(text: bytes, hit: np.ndarray) -> bytes:
    """A text without its hit words and what stands between two of them."""
    kept, at, begun = [], 0, None
    for word, flag in zip(_WORD.finditer(text), hit.tolist()):
        if flag and begun is None:
            begun = word.start()
        elif not flag and begun is not None:
            kept.append(text[at:begun])
            at, begun = word.start(), None
    return b"".join([*kept, text[at:begun] if begun is not None else text[at:]])


def mark_passages(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """The columns of ``docs`` with what it shares with the items.

    ``items`` has ``item_id`` and ``text``. A phrase is ``window`` words in a row, or a whole
    shorter item. Adds ``_n_words``, ``_n_hit`` (words inside any phrase), ``_items`` (ids of
    the items found, sorted as strings) and ``_cut``, the text without those passages.
    Null and empty texts have no words; null item ids count as ``null``; items repeated under
    one id count once. Without items nothing is hit. Columns that already have one of these
    names are replaced.
    """
    docs = docs.drop("_n_words", "_n_hit", "_items", "_cut")
    source = "_text"
    while source in docs.columns:
        source = f"_{source}"
    rows = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("null")).alias("i"),
                        F.col("text").cast("string").alias("t")).where("t IS NOT NULL")
    held = rows.agg(F.sum(F.octet_length("t"))).first()[0] or 0
    if held > MAX_ITEM_BYTES:
        raise ValueError(f"items hold {held} bytes of text; at most {MAX_ITEM_BYTES} fit a task")
    phrases = docs.sparkSession.sparkContext.broadcast(
        Phrases.of([(r["i"], r["t"].encode()) for r in rows.collect()], window))
    names = docs.columns

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.record_batches(batches):
            for first, texts in ta.chunked(batch.column(source), SHARD_BYTES):
                bounds, hit, found = find_in_shard(texts, phrases.value)
                own = batch.slice(first, len(texts))
                counts = np.diff(np.concatenate(([0], np.cumsum(hit)))[bounds])
                cut = [_without(t, hit[a:b]).decode("utf-8", "replace") if n else None
                       for t, a, b, n in zip(texts, bounds, bounds[1:], counts)]
                yield pa.RecordBatch.from_arrays(
                    [*(own.column(i) for i in range(len(names))), pa.array(np.diff(bounds)),
                     pa.array(counts.astype(np.int64)),
                     pa.array([sorted(x) for x in found], pa.list_(pa.string())),
                     pa.array(cut, pa.string())],
                    names=[*names, "_n_words", "_n_hit", "_items", "_cut"])

    schema = T.StructType([*docs.schema, *T._parse_datatype_string(
        "_n_words long, _n_hit long, _items array<string>, _cut string")])
    marked = docs.withColumn(source, F.col("text").cast("string")).mapInArrow(search, schema)
    return marked.withColumn("_cut", F.coalesce("_cut", F.col("text").cast("string")))


def documents_leaks(spark: SparkSession, location: str) -> DataFrame:
    """Words and items of the benchmark in every document."""
    docs = spark.read.parquet(f"{location}/documents.parquet").select("doc_id", "text")
    marked = mark_passages(docs, spark.read.parquet(f"{location}/benchmark.parquet"))
    return marked.select(
        "doc_id", F.col("_n_words").alias("n_words"), F.col("_n_hit").alias("n_hit"),
        F.size("_items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "_items"), 256).alias("items_sha256"),
        (F.col("_n_hit") > 0).alias("contaminated"))
