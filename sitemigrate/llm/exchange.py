"""Count keys over a whole corpus and give each block of documents the totals it asked for.

Documents are packed into blocks, each one row of a written table. A block sends each of its
distinct keys once, with its own count, to the part of the key range it falls in. A part adds
up the counts of all blocks and answers each block in the order of its keys. So a key that is
in every document costs one entry a block, and no task sees more than a slice of the key
range. Keys travel as arrays: never more rows than keys, and far fewer while blocks are large.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, functions as F

from ..session import materialize
from . import textarrays as ta

# Text in a block, and keys that a part adds up at once (about 100 bytes of memory each).
BLOCK_BYTES = 4 << 20
PART_KEYS = 1 << 20
NULL_ID = -(1 << 63)

BLOCKS = "block long, apart boolean, bytes long, doc_ids binary, flags binary, texts binary"
KEYS = "part long, block long, keys binary, counts binary"
TOTALS = "block long, part long, totals binary, odd_keys long, odd_total long"


@dataclass
class Block:
    """Some documents: ids, a flag each, and texts as UTF-8."""

    number: int
    doc_ids: np.ndarray
    flags: np.ndarray
    texts: list[bytes]

    def row(self, apart: bool) -> pa.RecordBatch:
        sizes = np.array([len(t) for t in self.texts], dtype="<i8")
        data = b"".join([sizes.tobytes(), *self.texts])
        packed = len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)
        return pa.RecordBatch.from_arrays(
            [pa.array([x], t) for x, t in (
                (self.number, pa.int64()), (apart, pa.bool_()), (int(sizes.sum()), pa.int64()),
                (self.doc_ids.tobytes(), pa.binary()), (self.flags.tobytes(), pa.binary()),
                (packed, pa.binary()))],
            names=["block", "apart", "bytes", "doc_ids", "flags", "texts"])

    @classmethod
    def of(cls, table: pa.Table | pa.RecordBatch, row: int = 0) -> Block:
        ids, flags, packed = (table.column(c)[row].as_py() for c in ("doc_ids", "flags", "texts"))
        data = pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), "zstd",
                             asbytes=True)
        ids = np.frombuffer(ids, "<i8")
        at = 8 * len(ids) + np.concatenate(([0], np.cumsum(np.frombuffer(data, "<i8", len(ids)))))
        return cls(table.column("block")[row].as_py(), ids, np.frombuffer(flags, np.uint8),
                   [data[a:b] for a, b in zip(at, at[1:])])

    def id_array(self) -> pa.Array:
        return pa.array(self.doc_ids, mask=self.doc_ids == NULL_ID)

    def pieces(self) -> Iterator[list[bytes]]:
        """The texts in runs small enough to hash at once."""
        part: list[bytes] = []
        held = 0
        for text in self.texts:
            if part and held + len(text) > ta.CHUNK_BYTES:
                yield part
                part, held = [], 0
            part.append(text)
            held += len(text)
        if part:
            yield part


def write_blocks(docs: DataFrame, flag: Column | None = None, apart: Column | None = None,
                 block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Pack ``doc_id`` and ``text`` (null: empty) of every row into a written table of BLOCKS.

    Each document keeps its ``flag``. Documents marked ``apart`` get blocks of their own.
    """
    false = F.lit(False)
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID)).alias("doc_id"),
                       F.col("text").cast("string").alias("text"),
                       *(F.coalesce(c if c is not None else false, false).alias(n)
                         for c, n in ((flag, "flag"), (apart, "apart"))))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        waiting: dict[bool, list[tuple[int, bool, bytes]]] = {False: [], True: []}
        held = {False: 0, True: 0}

        def close(side: bool) -> pa.RecordBatch:
            nonlocal number
            number += 1
            ids, flags, texts = zip(*waiting[side])
            waiting[side], held[side] = [], 0
            return Block(number, np.array(ids, dtype="<i8"), np.array(flags, dtype=np.uint8),
                         list(texts)).row(side)

        for batch in ta.record_batches(batches):
            names = batch.column("doc_id").to_pylist()
            flags, sides = batch.column("flag").to_pylist(), batch.column("apart").to_pylist()
            for first, texts in ta.chunked(batch.column("text")):
                for i, text in enumerate(texts, first):
                    side = sides[i]
                    waiting[side].append((names[i], flags[i], text))
                    held[side] += len(text) + 64
                    if held[side] >= block_bytes:
                        yield close(side)
        for side in (False, True):
            if waiting[side]:
                yield close(side)

    return materialize(rows.mapInArrow(pack, BLOCKS), "blocks")


def text_bytes(blocks: DataFrame) -> int:
    return blocks.agg(F.sum("bytes")).first()[0] or 0


def part_count(keys: int) -> int:
    """Parts for about this many keys in all blocks."""
    return max(1, -(-keys // PART_KEYS))


def send_keys(block: int, keys: np.ndarray, counts: np.ndarray, parts: int) -> pa.RecordBatch:
    """Rows of KEYS for a block's distinct, ascending keys."""
    width = (1 << 64) // parts + 1
    edges = np.array([width * i for i in range(1, parts)], dtype=np.uint64)
    cuts = np.concatenate(([0], np.searchsorted(keys, edges), [len(keys)]))
    full = np.flatnonzero(np.diff(cuts))
    runs = [(cuts[p], cuts[p + 1]) for p in full]
    return pa.RecordBatch.from_pydict({
        "part": pa.array(full, pa.int64()), "block": pa.array([block] * len(full), pa.int64()),
        "keys": pa.array([squeeze(keys[a:b]) for a, b in runs], pa.binary()),
        "counts": pa.array([planes(counts[a:b]) for a, b in runs], pa.binary())})


def planes(numbers: np.ndarray) -> bytes:
    """Whole numbers of 64 bits, byte plane by byte plane: the high planes are mostly zeros."""
    return np.ascontiguousarray(numbers, dtype="<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def unplanes(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<u8")[:, 0]


def squeeze(keys: np.ndarray) -> bytes:
    """Ascending keys as their differences, which compress well."""
    return planes(np.diff(keys, prepend=np.uint64(0)))


def unsqueeze(data: bytes) -> np.ndarray:
    return np.cumsum(unplanes(data), dtype=np.uint64)


def places(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, ascending, and the place of each key among them."""
    order = np.argsort(keys)
    ordered = keys[order]
    new = np.ones(len(keys), dtype=bool)
    new[1:] = ordered[1:] != ordered[:-1]
    found = np.empty(len(keys), dtype=np.int32)
    found[order] = np.cumsum(new, dtype=np.int32) - 1
    return ordered[new], found


def add_up(keys: DataFrame, add: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]
           ) -> DataFrame:
    """Totals for every block's keys.

    ``add`` gets the group number, count and block number of each entry of a part, and returns
    one or more answers for each (entries x kinds), whole numbers below 2**53. Each part also reports, in
    one of its rows, how many distinct odd keys have a count and what these add up to.
    """
    def answer(table: pa.Table) -> pa.Table:
        ta.release_memory()
        part = table.column("part")[0].as_py()
        blocks = table.column("block").to_numpy()
        sizes = [len(c.as_buffer()) // 8 for c in table.column("counts")]
        counts = np.concatenate([unplanes(c.as_py()) for c in table.column("counts")])
        every = np.concatenate([unsqueeze(k.as_py()) for k in table.column("keys")])
        group = places(every)[1]
        odd = (every & np.uint64(1)).astype(bool)
        sums = np.bincount(group[odd], weights=counts[odd]) if odd.any() else np.zeros(1)
        rest = [0] * (len(blocks) - 1)
        found = add(group, counts, np.repeat(blocks, sizes)).reshape(len(every), -1)
        ends = np.cumsum(sizes)
        return pa.table({
            "block": pa.array(blocks), "part": pa.array([part] * len(blocks), pa.int64()),
            "totals": pa.array([bytes([found.shape[1]]) + b"".join(map(planes, found[e - n:e].T))
                                for n, e in zip(sizes, ends)], pa.binary()),
            "odd_keys": pa.array([int((sums > 0).sum()), *rest], pa.int64()),
            "odd_total": pa.array([int(sums.sum()), *rest], pa.int64())})

    return keys.groupBy("part").applyInArrow(answer, TOTALS)


def sum_counts(group: np.ndarray, counts: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """Sum of the counts of each key over all blocks."""
    return np.bincount(group, weights=counts)[group]


def answers(table: pa.Table) -> np.ndarray:
    """A block's totals, in the order of the keys it sent: a column for each kind."""
    if not table.num_rows:
        return np.zeros((0, 2), dtype=np.uint64)
    order = np.argsort(table.column("part").to_numpy())
    found = []
    for i in order:
        data = table.column("totals")[int(i)].as_py()
        kinds = np.frombuffer(data, np.uint8, offset=1).reshape(data[0], -1)
        found.append(np.stack([unplanes(k) for k in kinds], axis=1))
    return np.concatenate(found)
