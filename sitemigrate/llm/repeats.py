"""Remove byte strings that occur more than once in a corpus, by a depth-limited radix sort.

Every position starts a window of 200 bytes, and only windows that are equal to the last byte
matter, so suffixes are told apart through that depth and no further. The sort runs in passes
from the most significant digit. After each pass a group of one is finished and drops out:

1. The lead of a window, the half-window inside it with the smallest hash. Equal windows have
   equal leads, and neighbouring windows mostly share theirs, so they form runs.
2. The whole string that a run of windows covers. If it occurs again, all its windows do.
3. The full window, for the few windows that the first two passes leave open.

Groups that remain are exactly the repeated windows. Digits are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ..session import materialize
from . import exchange as ex
from . import textarrays as ta

WINDOW = 200
# Text in a block. Near copies may need a 64-bit hash for every byte of it.
BLOCK_BYTES = 1 << 20


class Runs(NamedTuple):
    """Runs of windows with one lead, in the joined texts of a block's piece."""

    starts: np.ndarray
    ends: np.ndarray
    leads: np.ndarray
    strings: np.ndarray
    hashes: ta.RollingHash
    offsets: np.ndarray


def find_runs(texts: list[bytes], window: int) -> Runs:
    """Split the windows of each text (by first byte) into runs."""
    data, offsets = ta.joined(texts)
    hashes = ta.RollingHash(data)
    lead = (window + 1) // 2
    choices = window - lead + 1
    keys = hashes.windows(lead)
    n = len(data) - window + 1
    none = np.zeros(0, dtype=np.int64)
    if n <= 0:
        return Runs(none, none, none.astype(np.uint64), none.astype(np.uint64), hashes, offsets)
    # The smallest hash of each window, the leftmost where several are equal.
    low = np.uint64(0xFFFFFFFF)
    least = (keys & ~low) | np.arange(len(keys), dtype=np.uint64)
    size = 1
    while 2 * size <= choices:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    if size < choices:
        least = np.minimum(least[:n], least[choices - size:choices - size + n])
    at = (least[:n] & low).astype(np.int64)
    whole = np.zeros(n + 1, dtype=np.int8)
    begins, stops = offsets[:-1], offsets[1:] - 1
    fits = stops - begins >= window
    np.add.at(whole, begins[fits], 1)
    np.add.at(whole, stops[fits] - window + 1, -1)
    inside = np.cumsum(whole[:-1]) > 0
    change = np.ones(n, dtype=bool)
    change[1:] = (at[1:] != at[:-1]) | (inside[1:] != inside[:-1])
    # A text may end where the next one's first window begins.
    change[begins[fits]] = True
    starts = np.flatnonzero(change)
    ends = np.append(starts[1:], n)
    good = inside[starts]
    starts, ends = starts[good], ends[good]
    return Runs(starts, ends, keys[at[starts]], hashes.spans(starts, ends - 1 + window), hashes,
                offsets)


def _digits(block: ex.Block, window: int) -> list[np.ndarray]:
    """Leads and strings of all runs of a block, piece by piece.

    Leads are the smallest of many hashes, so they are mixed anew to spread over the key range.
    """
    digits = []
    for texts in block.pieces():
        found = find_runs(texts, window)
        digits += [ta.mix(found.leads), ~found.strings]
    return digits


def _windows(runs: Runs, chosen: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """First bytes and hashes of all windows of the chosen runs."""
    starts, sizes = runs.starts[chosen], (runs.ends - runs.starts)[chosen]
    after = np.concatenate(([0], np.cumsum(sizes)))
    places = np.repeat(starts - after[:-1], sizes) + np.arange(after[-1])
    return places, runs.hashes.spans(places, places + window)


def _count_first(group: np.ndarray, counts: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """Occurrences of each key, and whether the block is the first to hold it."""
    first = np.full(group.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(first, group, blocks)
    return np.stack([np.bincount(group, weights=counts)[group], first[group] == blocks], axis=1)


def _distinct(columns: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys, the place of each entry among them, and their counts."""
    keys, place = ex.places(np.concatenate(columns) if columns else np.zeros(0, dtype=np.uint64))
    return keys, place, np.bincount(place, minlength=len(keys))


def mark_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """What is left of every ``text`` without the bytes of windows that start anywhere else too.

    Returns ``doc_id``, ``n_bytes``, ``spans`` (start and end of each removed run, in bytes of
    the text as UTF-8) and ``kept`` (the remaining bytes; a cut may fall inside a character).
    Windows are judged on the texts as they are and never cross documents. Repeated rows are
    repeats of each other. Null texts are empty; texts shorter than a window stay whole.
    """
    blocks = ex.write_blocks(docs, block_bytes=BLOCK_BYTES)
    size = ex.text_bytes(blocks)
    parts = ex.part_count(size // 20)

    def send_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.record_batches(batches):
            for row in range(batch.num_rows):
                block = ex.Block.of(batch, row)
                keys, _, counts = _distinct(_digits(block, window))
                yield ex.send_keys(block.number, keys, counts, parts)

    runs = materialize(ex.add_up(blocks.mapInArrow(send_runs, ex.KEYS), _count_first), "runs")

    def second_pass(table: pa.Table, totals: pa.Table) -> pa.Table:
        """Covered windows so far and open runs, with the windows that must be compared."""
        ta.release_memory()
        block = ex.Block.of(table)
        answers = ex.answers(totals)[_distinct(_digits(block, window))[1]]
        state, windows = [], []
        at = 0
        for texts in block.pieces():
            piece = find_runs(texts, window)
            n = len(piece.starts)
            lead, string = answers[at:at + n], answers[at + n:at + 2 * n]
            at += 2 * n
            repeated = string[:, 0] > 1
            mixed = string[:, 0] < lead[:, 0]
            state.append(np.where(repeated, 2, np.where(mixed, 1, 0)).astype(np.uint8))
            # Windows of a repeated run are compared once, on behalf of all its copies.
            for chosen, times in ((mixed & ~repeated, 1), (mixed & repeated & (string[:, 1] > 0), 2)):
                keys = _windows(piece, np.flatnonzero(chosen), window)[1]
                windows += [keys] * times
        keys, _, counts = _distinct(windows)
        return pa.table({
            "block": pa.array([block.number], pa.int64()),
            "state": pa.array([np.concatenate(state or [np.zeros(0, np.uint8)]).tobytes()],
                              pa.binary()),
            "keys": pa.array([ex.squeeze(keys)], pa.binary()),
            "counts": pa.array([np.minimum(counts, 1 << 31).astype("<u4").tobytes()],
                               pa.binary())})

    opened = materialize(blocks.groupBy("block").cogroup(runs.groupBy("block")).applyInArrow(
        second_pass, "block long, state binary, keys binary, counts binary"), "open-windows")
    parts = ex.part_count(size // 12)

    def send_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.record_batches(batches):
            for row in range(batch.num_rows):
                keys, counts = (batch.column(c)[row].as_py() for c in ("keys", "counts"))
                yield ex.send_keys(batch.column("block")[row].as_py(), ex.unsqueeze(keys),
                                   np.frombuffer(counts, "<u4"), parts)

    compared = ex.add_up(opened.select("block", "keys", "counts").mapInArrow(
        send_windows, ex.KEYS), ex.sum_counts)

    def cut(table: pa.Table, totals: pa.Table) -> pa.Table:
        ta.release_memory()
        block, answers = ex.Block.of(table), ex.answers(totals)[:, 0]
        state = np.frombuffer(table.column("state")[0].as_py(), np.uint8)
        keys = ex.unsqueeze(table.column("keys")[0].as_py())
        sizes, spans, kept = [], [], []
        at = 0
        for texts in block.pieces():
            piece = find_runs(texts, window)
            own = state[at:at + len(piece.starts)]
            at += len(own)
            cover = np.zeros(piece.offsets[-1] + 1, dtype=np.int32)
            whole = own == 2
            np.add.at(cover, piece.starts[whole], 1)
            np.add.at(cover, piece.ends[whole] - 1 + window, -1)
            places, hashes = _windows(piece, np.flatnonzero(own == 1), window)
            places = places[answers[np.searchsorted(keys, hashes)] > 1]
            np.add.at(cover, places, 1)
            np.add.at(cover, places + window, -1)
            hit = np.cumsum(cover) > 0
            edges = np.flatnonzero(np.diff(hit, prepend=False))
            starts, ends = edges[::2], edges[1::2]
            first = np.searchsorted(starts, piece.offsets)
            for i, text in enumerate(texts):
                cuts = [(int(a), int(b)) for a, b in zip(
                    starts[first[i]:first[i + 1]] - piece.offsets[i],
                    ends[first[i]:first[i + 1]] - piece.offsets[i])]
                bounds = [0, *(x for c in cuts for x in c), len(text)]
                sizes.append(len(text))
                spans.append([{"start": a, "end": b} for a, b in cuts])
                kept.append(b"".join(text[a:b] for a, b in zip(bounds[::2], bounds[1::2])))
        return pa.table({
            "doc_id": block.id_array(), "n_bytes": pa.array(sizes, pa.int64()),
            "spans": pa.array(spans, pa.list_(pa.struct([("start", pa.int64()),
                                                         ("end", pa.int64())]))),
            "kept": pa.array(kept, pa.binary())})

    texts = blocks.join(opened.select("block", "state", "keys"), "block")
    return texts.groupBy("block").cogroup(compared.groupBy("block")).applyInArrow(
        cut, "doc_id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary")


def documents_repeats(spark: SparkSession, location: str) -> DataFrame:
    """How much of every document repeats elsewhere, and a checksum of the rest."""
    marked = mark_repeats(spark.read.parquet(f"{location}/documents.parquet"))
    removed = "aggregate(spans, 0L, (n, s) -> n + s.end - s.start)"
    return marked.selectExpr("doc_id", "n_bytes", f"{removed} AS n_removed",
                             "CAST(size(spans) AS long) AS n_spans", "sha2(kept, 256) AS kept_sha256")
