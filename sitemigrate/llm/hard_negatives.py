"""Hard negatives of anchor vectors by exact integer scores, from tables of subset sums.

Components become integers, floor(scale * x). For every eight dimensions of an anchor, a table
holds the sums of all 256 subsets of its components. Candidates are stored as bit planes: one
byte for eight dimensions and one bit of their components. So a plane's part of a score is one
table lookup per byte, and the planes are shifted and added up to the exact inner product.

Candidates lie in blocks, and every block meets every anchor once for an anchor's positives
(rows of its label alone) and once for its negatives. A task keeps only the best few rows of
each anchor, however many blocks it sees.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window, functions as F

from ..session import materialize
from . import textarrays as ta

# Components in a block of candidates, and rows in a block of anchors.
BLOCK_COMPONENTS = 1 << 20
ANCHOR_ROWS = 256
# Table entries at once, rows scored at once, and candidate blocks that share their anchors' copies.
TABLE_ENTRIES = 1 << 20
STEP_ROWS = 512
CELL_BLOCKS = 64

CANDIDATES = ("block long, low long, planes int, ids binary, labels binary, bits binary")
ANCHORS = "anchors long, dims int, data binary"
FOUND = "anchor_id long, positive_id long, positive_score long, found_id long, score long"
LISTS = np.dtype([("row", "<i4"), ("positive", "<i8"), ("high", "<i8")])


def _integers(column: pa.Array, scale: float) -> np.ndarray:
    """Rows x dimensions of floor(scale * x), filled up with zeros to whole bytes of dimensions."""
    sizes = np.diff(column.offsets.to_numpy())
    values = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    if np.abs(values).max(initial=0) >= 1 << 61:
        raise OverflowError("a component times the scale passes 61 bits")
    out = np.zeros((len(sizes), max(1, -(-int(sizes.max(initial=0)) // 8)) * 8), dtype=np.int64)
    place = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out[np.repeat(np.arange(len(sizes)), sizes), place] = values
    return out


def to_planes(values: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Smallest value, number of planes, and planes x bytes x rows of what is above it."""
    low = int(values.min())
    above = (values - low).astype(np.uint64)
    planes = int(above.max()).bit_length()
    bits = [np.packbits(((above >> np.uint64(p)) & np.uint64(1)).astype(np.uint8), axis=1,
                        bitorder="little").T for p in range(planes)]
    return low, planes, np.array(bits, dtype=np.uint8).reshape(planes, -1, len(values))


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """Groups of eight dimensions x 256 subsets x anchors: the sum of each subset."""
    groups = anchors.T.reshape(-1, 8, len(anchors))
    sums = np.zeros((len(groups), 256, len(anchors)), dtype=anchors.dtype)
    for d in range(8):
        sums[:, 1 << d:2 << d] = sums[:, :1 << d] + groups[:, d, None]
    return sums


def scores(sums: np.ndarray, low_part: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Rows x anchors: exact inner products of a block's rows, given as planes x bytes x rows."""
    total = np.zeros((bits.shape[2], sums.shape[2]), dtype=sums.dtype)
    for plane in bits[::-1]:
        total <<= 1
        for group, subset in zip(sums, plane):
            total += group[subset]
    return total + low_part


@dataclass
class Best:
    """The first ``k`` rows of every list, by falling score and rising id."""

    k: int
    lists: np.ndarray
    ids: np.ndarray
    scores: np.ndarray

    @classmethod
    def none(cls, k: int) -> Best:
        return cls(k, *(np.zeros(0, dtype=np.int64) for _ in range(3)))

    def add(self, lists: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        lists, ids, scores = (np.concatenate(pair) for pair in (
            (self.lists, lists), (self.ids, ids), (self.scores, scores)))
        order = np.lexsort((ids, -scores, lists))
        lists = lists[order]
        first = np.searchsorted(lists, lists)
        keep = np.arange(len(lists)) - first < self.k
        self.lists, self.ids, self.scores = lists[keep], ids[order][keep], scores[order][keep]

    def least(self, n: int) -> np.ndarray:
        """The score that a row needs to enter each list."""
        out = np.full(n, np.iinfo(np.int64).min)
        full = np.bincount(self.lists, minlength=n) == self.k
        last = np.searchsorted(self.lists, np.arange(n), side="right") - 1
        out[full] = self.scores[last[full]]
        return out


class AnchorBlock:
    """Some anchors with the lists to fill: one each for positives, one a positive for negatives."""

    def __init__(self, data: bytes, dims: int, k: int, percent: int | None):
        n, m = np.frombuffer(data, "<i8", 2)
        at = 16
        self.ids = np.frombuffer(data, "<i8", n, at)
        self.labels = np.frombuffer(data, "<i8", n, at + 8 * n)
        self.values = np.frombuffer(data, "<i8", n * dims, at + 16 * n).reshape(n, dims)
        self.lists = np.frombuffer(data, LISTS, m, at + 8 * n * (2 + dims))
        self.percent, self.best = percent, Best.none(k)
        # A negative's score is at least this share of the positive's, rounded up.
        self.floor = -(-self.lists["high"].astype(object) * (percent or 0) // 100).astype(np.int64)

    def meet(self, low: int, bits: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> None:
        """Score a block's rows, which are sorted by label, and keep each list's best."""
        dims = bits.shape[1] * 8
        values = np.zeros((len(self.ids), dims), dtype=np.int64)
        shared = min(dims, self.values.shape[1])
        values[:, :shared] = self.values[:, :shared]
        # Every step of a score stays below this.
        bound = int(np.abs(values).sum(axis=1, dtype=np.float64).max()) * (
            abs(low) + (2 << bits.shape[0]))
        if bound >= 1 << 63:
            raise OverflowError("inner products may pass 64 bits")
        values = values.astype(np.int32 if bound < 1 << 31 else np.int64)
        low_part = values.sum(axis=1, dtype=values.dtype) * values.dtype.type(low)
        step = max(1, TABLE_ENTRIES // (dims * 32))
        for first in range(0, len(values), step):
            part = slice(first, first + step)
            sums = subset_sums(values[part])
            if self.percent is None:
                for label in np.unique(self.labels[part]):
                    a, b = np.searchsorted(labels, (label, label + 1))
                    mine = np.flatnonzero(self.labels[part] == label)
                    if a < b:
                        self._positives(np.ascontiguousarray(sums[:, :, mine]),
                                        low_part[part][mine], bits[:, :, a:b], ids[a:b],
                                        first + mine)
            else:
                self._negatives(sums, low_part[part], bits, ids, labels, first)

    def _positives(self, sums, low_part, bits, ids, anchors) -> None:
        for at in range(0, len(ids), STEP_ROWS):
            found = scores(sums, low_part, bits[:, :, at:at + STEP_ROWS])
            row, column = np.nonzero(found >= self.best.least(len(self.ids))[anchors])
            other = ids[at + row] != self.ids[anchors[column]]
            row, column = row[other], column[other]
            self.best.add(anchors[column], ids[at + row], found[row, column].astype(np.int64))

    def _negatives(self, sums, low_part, bits, ids, labels, first) -> None:
        n = sums.shape[2]
        a, b = np.searchsorted(self.lists["row"], (first, first + n))
        high = self.lists["high"]
        if a == b:
            return
        top = np.full(n, np.iinfo(np.int64).min)
        np.maximum.at(top, self.lists["row"][a:b] - first, high[a:b])
        begin = np.searchsorted(self.lists["row"], np.arange(first, first + n))
        count = np.searchsorted(self.lists["row"], np.arange(first, first + n), "right") - begin
        for at in range(0, len(ids), STEP_ROWS):
            found = scores(sums, low_part, bits[:, :, at:at + STEP_ROWS])
            need = np.maximum(self.floor, self.best.least(len(self.lists)))
            least = np.full(n, np.iinfo(np.int64).max)
            np.minimum.at(least, self.lists["row"][a:b] - first, need[a:b])
            row, column = np.nonzero((found <= top) & (found >= least))
            other = labels[at + row] != self.labels[first + column]
            row, column = row[other], column[other]
            # One entry for each list of the anchor.
            times = count[column]
            lists = (np.repeat(begin[column] - np.cumsum(times) + times, times)
                     + np.arange(times.sum()))
            row, column = np.repeat(row, times), np.repeat(column, times)
            score = found[row, column].astype(np.int64)
            fits = (score <= high[lists]) & (score >= need[lists])
            self.best.add(lists[fits], ids[at + row[fits]], score[fits])

    def rows(self) -> pa.RecordBatch:
        best = self.best
        if self.percent is None:
            anchor = best.lists
            positive = high = np.zeros(len(anchor), dtype=np.int64)
        else:
            mine = self.lists[best.lists]
            anchor, positive, high = mine["row"], mine["positive"], mine["high"]
        return pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (self.ids[anchor], positive, high, best.ids, best.scores)],
            names=["anchor_id", "positive_id", "positive_score", "found_id", "score"])


def _candidate_blocks(rows: DataFrame, scale: float) -> DataFrame:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        waiting: list[tuple[np.ndarray, ...]] = []

        def close() -> pa.RecordBatch:
            nonlocal number
            number += 1
            width = max(v.shape[1] for _, _, v in waiting)
            ids, labels = (np.concatenate([w[i] for w in waiting]) for i in (0, 1))
            values = np.concatenate([np.pad(v, ((0, 0), (0, width - v.shape[1])))
                                     for _, _, v in waiting])
            waiting.clear()
            order = np.lexsort((ids, labels))
            low, planes, bits = to_planes(values[order])
            return pa.RecordBatch.from_arrays(
                [pa.array([number]), pa.array([low]), pa.array([planes], pa.int32()),
                 *(pa.array([x.tobytes()], pa.binary()) for x in (ids[order], labels[order], bits))],
                names=["block", "low", "planes", "ids", "labels", "bits"])

        held = 0
        for batch in ta.record_batches(batches):
            values = _integers(batch.column("vector"), scale)
            ids, labels = (batch.column(c).to_numpy() for c in ("vec_id", "label"))
            step = max(1, BLOCK_COMPONENTS // values.shape[1])
            for at in range(0, len(ids), step):
                part = slice(at, at + step)
                waiting.append((ids[part], labels[part], values[part]))
                held += waiting[-1][2].size
                if held >= BLOCK_COMPONENTS:
                    yield close()
                    held = 0
        if waiting:
            yield close()

    return rows.mapInArrow(pack, CANDIDATES)


def _anchor_blocks(anchors: DataFrame, scale: float) -> DataFrame:
    """Pack anchors, with their positives' ids and scores if there are any, into blocks."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in ta.record_batches(batches):
            for at in range(0, batch.num_rows, ANCHOR_ROWS):
                part = batch.slice(at, ANCHOR_ROWS)
                values = _integers(part.column("vector"), scale)
                lists = [(row, p["id"], p["score"])
                         for row, found in enumerate(part.column("positives").to_pylist())
                         for p in found or ()]
                ids, labels = (part.column(c).to_numpy() for c in ("vec_id", "label"))
                data = b"".join([np.array([len(ids), len(lists)], dtype="<i8").tobytes(),
                                 *(x.tobytes() for x in (ids, labels, values)),
                                 np.array(lists, dtype=LISTS).tobytes()])
                number += 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number]), pa.array([values.shape[1]], pa.int32()),
                     pa.array([data], pa.binary())], names=["anchors", "dims", "data"])

    return anchors.mapInArrow(pack, ANCHORS)


def _search(candidates: DataFrame, anchors: DataFrame, cells: int, k: int,
            percent: int | None) -> DataFrame:
    """The best rows of every anchor's lists, at least once for each task that saw the anchor."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, AnchorBlock] = {}
        held = 0
        for batch in ta.record_batches(batches):
            for i in range(batch.num_rows):
                row = {c: batch.column(c)[i] for c in batch.schema.names}
                name = row["anchors"].as_py()
                if name not in seen:
                    data = row["data"].as_py()
                    held += len(data)
                    seen[name] = AnchorBlock(data, row["dims"].as_py(), k, percent)
                ids, labels = (np.frombuffer(row[c].as_buffer(), "<i8") for c in ("ids", "labels"))
                bits = np.frombuffer(row["bits"].as_buffer() or b"", np.uint8)
                planes = row["planes"].as_py()
                seen[name].meet(row["low"].as_py(),
                                bits.reshape(planes, -1, len(ids)) if planes else
                                np.zeros((0, row["dims"].as_py() // 8, len(ids)), np.uint8),
                                ids, labels)
                if held > 64 << 20:
                    yield from (block.rows() for block in seen.values())
                    seen, held = {}, 0
        yield from (block.rows() for block in seen.values())

    spread = anchors.withColumn("cell", F.explode(F.sequence(F.lit(0), F.lit(cells - 1))))
    placed = candidates.withColumn("cell", F.pmod(F.xxhash64("block"), F.lit(cells)).cast("int"))
    return placed.join(spread, "cell").drop("cell", "block").mapInArrow(search, FOUND)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                   percent: int = 80, scale: float = 256) -> DataFrame:
    """For each anchor and positive, the best rows of other labels that score nearly as high.

    ``vectors`` has ``vec_id``, an integer ``label`` and ``vector``; ``is_anchor`` marks anchors.
    A row's score is its integer inner product with the anchor; ties go to the smaller id. An
    anchor's positives are the first other rows of its label. Negatives have another label and
    a score from ``percent`` of the positive's up to the positive's own. Returns ``anchor_id``,
    ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows with a null id, label, vector or component, or one that is not finite, take no part.
    Of rows that share an id, the first by label and vector counts. Shorter vectors count as
    filled up with zeros. Without anchors, or without rows in reach, there are no rows. Scores
    that could pass 64 bits stop the job.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = (vectors.select(F.col("vec_id").cast("long").alias("vec_id"),
                           F.col("label").cast("long").alias("label"), "vector",
                           F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
            .where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
            .groupBy("vec_id").agg(F.min(F.struct("label", "vector", "anchor")).alias("_row"))
            .select("vec_id", "_row.*"))
    candidates = materialize(_candidate_blocks(rows, scale), "negative-candidates")
    cells = min(max(candidates.count(), 1), 1 << 16)
    cells = max(min(cells, 4 * vectors.sparkSession.sparkContext.defaultParallelism),
                -(-cells // CELL_BLOCKS))
    anchors = rows.where("anchor")

    none = F.lit(None).cast("array<struct<id:long,score:long>>").alias("positives")
    first = materialize(_anchor_blocks(anchors.select("*", none), scale), "negative-anchors")
    best_first = F.struct((-F.col("score")).alias("_s"), "found_id")
    by_anchor = Window.partitionBy("anchor_id").orderBy(best_first)
    near = (_search(candidates, first, cells, positives, None)
            .withColumn("_n", F.row_number().over(by_anchor)).where(F.col("_n") <= positives)
            .groupBy(F.col("anchor_id").alias("vec_id"))
            .agg(F.collect_list(F.struct(F.col("found_id").alias("id"), "score"))
                 .alias("positives")))

    second = materialize(_anchor_blocks(anchors.join(near, "vec_id"), scale), "negative-lists")
    by_positive = Window.partitionBy("anchor_id", "positive_id").orderBy(best_first)
    found = _search(candidates, second, cells, negatives, percent)
    return (found.withColumn("rank", F.row_number().over(by_positive))
            .where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"),
                    "positive_score", F.col("score").alias("negative_score")))
