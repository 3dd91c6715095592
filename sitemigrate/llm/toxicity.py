"""Toxicity classifier on character n-grams, scaled by naive Bayes log-count ratios.

Each n-gram's feature value is the log ratio of how often toxic and other labelled texts
hold it. A logistic regression learns weights on these scaled features, and only on the
n-grams whose ratio is well supported, so the model has a fixed size whatever the corpus.
Training on a corpus takes a bounded sample of its labelled documents, so that only their
texts are looked up.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..session import materialize
from . import textarrays as ta

# Hash slots for n-grams of these lengths in characters.
SLOT_BITS = 22
LENGTHS = (4, 5)
# The regression sees at most this many labelled texts and this many n-grams.
SAMPLE_TEXTS = 20_000
MAX_FEATURES = 4_000


def ngram_slots(texts: list[bytes], keep: np.ndarray | None = None
                ) -> tuple[np.ndarray, np.ndarray]:
    """Text number and slot of every distinct character n-gram of each text.

    Letters A-Z count as a-z. ``keep`` marks the slots of interest; others are left out.
    """
    data, offsets = ta.joined([t.lower() for t in texts])
    # The end of the data bounds the last character.
    starts = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    rolling = ta.RollingHash(data)
    places = []
    for length in LENGTHS:
        begin, end = starts[:-length], starts[length:]
        slots = (rolling.spans(begin, end) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        if keep is not None:
            found = np.flatnonzero(keep[slots])
            begin, end, slots = begin[found], end[found], slots[found]
        text_of = np.searchsorted(offsets, begin, side="right") - 1
        whole = end < offsets[text_of + 1]
        places.append((text_of[whole] << SLOT_BITS) | slots[whole])
    both = ta.distinct(np.concatenate(places))
    return both >> SLOT_BITS, both & ((1 << SLOT_BITS) - 1)


@dataclass
class Model:
    """Weight per n-gram slot (zero for those without influence) and the intercept."""

    slots: np.ndarray
    weights: np.ndarray
    intercept: float

    def scores(self, texts: list[bytes]) -> np.ndarray:
        table = np.zeros(1 << SLOT_BITS, dtype=np.float32)
        table[self.slots] = self.weights
        return self._scores(texts, table)

    def _scores(self, texts: list[bytes], table: np.ndarray) -> np.ndarray:
        text_of, slots = ngram_slots(texts, table != 0)
        total = np.bincount(text_of, weights=table[slots], minlength=len(texts))
        if self.intercept == -math.inf:
            return np.zeros(len(texts))
        return 1 / (1 + np.exp(-np.clip(total + self.intercept, -500, 500)))


def _slot_counts(labelled: DataFrame) -> DataFrame:
    """Toxic and other texts that hold each slot; slots seen in one text only are of no use."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, 1 << SLOT_BITS), dtype=np.int32)
        for batch in ta.record_batches(batches):
            toxic = batch.column("toxic").to_numpy(zero_copy_only=False)
            for first, texts in ta.chunked(batch.column("text")):
                text_of, slots = ngram_slots(texts)
                label = toxic[first + text_of]
                for y in (0, 1):
                    found, held_by = np.unique(slots[label == y], return_counts=True)
                    totals[y, found] += held_by.astype(np.int32)
        used = np.flatnonzero(totals.any(axis=0))
        for part in np.array_split(used, len(used) // 100_000 + 1):
            yield pa.RecordBatch.from_arrays(
                [pa.array(part), *(pa.array(totals[y, part].astype(np.int64)) for y in (0, 1))],
                names=["slot", "other", "toxic"])

    return (labelled.mapInArrow(count, "slot long, other long, toxic long")
            .groupBy("slot").agg(F.sum("other").alias("other"), F.sum("toxic").alias("toxic"))
            .where("other + toxic > 1"))


def _rows(labelled: DataFrame, slots: np.ndarray) -> DataFrame:
    """Each text's label and the numbers of the chosen slots that it holds."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = np.full(1 << SLOT_BITS, -1, dtype=np.int32)
        number[slots] = np.arange(len(slots))
        for batch in ta.record_batches(batches):
            toxic = batch.column("toxic").to_numpy(zero_copy_only=False)
            for first, texts in ta.chunked(batch.column("text")):
                text_of, held = ngram_slots(texts, number >= 0)
                cuts = np.searchsorted(text_of, np.arange(len(texts) + 1))
                held = number[held]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(toxic[first:first + len(texts)].astype(np.int32)),
                     pa.array([held[a:b].tobytes() for a, b in zip(cuts, cuts[1:])],
                              pa.binary())], names=["toxic", "held"])

    return labelled.mapInArrow(encode, "toxic int, held binary")


def fit_regression(text_of: np.ndarray, features: np.ndarray, ratios: np.ndarray,
                   toxic: np.ndarray, penalty: float = 1e-4, steps: int = 150
                   ) -> tuple[np.ndarray, float]:
    """Logistic regression on binary features scaled by ``ratios``, by accelerated descent."""
    n = max(1, len(toxic))
    values = ratios[features]
    sizes = np.bincount(text_of, weights=values ** 2, minlength=n)
    step = 4 / max(1.0, float(np.quantile(sizes, 0.99)) + 1)
    weights, intercept = np.zeros(len(ratios)), 0.0
    speed, speed0 = np.zeros(len(ratios)), 0.0
    for _ in range(steps):
        ahead, ahead0 = weights + 0.9 * speed, intercept + 0.9 * speed0
        margin = np.bincount(text_of, weights=values * ahead[features], minlength=n) + ahead0
        error = 1 / (1 + np.exp(-np.clip(margin, -500, 500))) - toxic
        slope = np.bincount(features, weights=values * error[text_of],
                            minlength=len(ratios)) / n + penalty * ahead
        speed, speed0 = 0.9 * speed - step * slope, 0.9 * speed0 - step * error.mean()
        weights, intercept = weights + speed, intercept + speed0
    return weights, intercept


def train(labelled: DataFrame, sample: int = SAMPLE_TEXTS) -> Model:
    """Learn from ``text`` and ``toxic`` (0 or 1; rows with another value are left out).

    Counts and ratios come from all rows, the weights from at most ``sample`` of them. Rows of
    both labels are needed to tell texts apart; without them every score is 0.
    """
    labelled = materialize(labelled.where("toxic IN (0, 1)").select(
        F.col("text").cast("string"), F.col("toxic").cast("int")), "toxic-labelled")
    sizes = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    none, some = sizes.get(0, 0), sizes.get(1, 0)
    if not (none and some):
        return Model(np.zeros(0, dtype=np.int64), np.zeros(0), -math.inf)
    share_toxic, share_other = ((F.col("toxic") + 1) / F.lit(some + 2.0),
                                (F.col("other") + 1) / F.lit(none + 2.0))
    spread = F.sqrt(1 / (F.col("toxic") + 1) + 1 / (F.col("other") + 1))
    ratio = F.log(share_toxic / share_other)
    chosen = (_slot_counts(labelled).select("slot", ratio.alias("ratio"),
                                            F.abs(ratio / spread).alias("support"))
              .where("support > 3").orderBy(F.desc("support"), "slot")
              .limit(MAX_FEATURES).toPandas())
    slots, ratios = chosen["slot"].to_numpy(np.int64), chosen["ratio"].to_numpy(float)
    total = none + some
    share = min(1.0, sample / max(1, total))
    picked = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share * (1 << 20))
    rows = _rows(picked, slots).limit(sample).collect()
    held = [np.frombuffer(r["held"], dtype=np.int32) for r in rows]
    text_of = np.repeat(np.arange(len(rows)), [len(h) for h in held])
    features = np.concatenate(held) if held else np.zeros(0, dtype=np.int32)
    toxic = np.array([r["toxic"] for r in rows], dtype=float)
    weights, intercept = fit_regression(text_of, features, ratios, toxic)
    return Model(slots, weights * ratios, intercept)


def score_texts(docs: DataFrame, model: Model) -> DataFrame:
    """The columns of ``docs`` with ``_toxicity`` from 0 to 1. Null texts count as empty.

    A column that already has that name is replaced.
    """
    docs = docs.drop("_toxicity")
    source = "_text"
    while source in docs.columns:
        source = f"_{source}"
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << SLOT_BITS, dtype=np.float32)
        table[shared.value.slots] = shared.value.weights
        for batch in ta.record_batches(batches):
            parts = [shared.value._scores(texts, table)
                     for _, texts in ta.chunked(batch.column(source))]
            columns = [c for c, name in zip(batch.columns, batch.schema.names) if name != source]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(np.concatenate(parts))],
                names=[*(n for n in batch.schema.names if n != source), "_toxicity"])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema]
    return (docs.withColumn(source, F.col("text").cast("string"))
            .mapInArrow(score, ", ".join([*fields, "_toxicity double"])))


def fold(column: Column, folds: int) -> Column:
    """Fold of a row by the checksum of its id as text."""
    return F.pmod(F.crc32(F.coalesce(column.cast("string"), F.lit("")).cast("binary")),
                  F.lit(folds))


def train_on_documents(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_TEXTS) -> Model:
    """Learn from at most ``sample`` labels outside the held-out fold (the first of five).

    The labels are chosen by a hash of their id. Being few, they go to the documents, whose
    texts therefore stay where they are.
    """
    marks = (labels.where((fold(F.col("doc_id"), 5) != 0) & F.col("toxic").isin(0, 1))
             .select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    return train(docs.select("doc_id", "text").join(F.broadcast(marks), "doc_id"), sample)


def documents_toxicity(spark: SparkSession, location: str) -> DataFrame:
    """Toxicity score of every document, and which documents the training left out."""
    docs = spark.read.parquet(f"{location}/documents.parquet").select("doc_id", "text")
    model = train_on_documents(docs, spark.read.parquet(f"{location}/labels.parquet"))
    return (score_texts(docs, model).select(
        "doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"),
        F.col("_toxicity").alias("score"),
        (F.col("_toxicity") >= 0.5).cast("int").alias("predicted")))
