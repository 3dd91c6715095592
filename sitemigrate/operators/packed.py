"""Send many small records between tasks as a few rows of packed numbers.

A row in a shuffle takes some 20 bytes beside its values. Records of two or three small numbers
are therefore sent thousands at a time: one row for each part of the ids they are meant for.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def part_of(ids: np.ndarray, parts: int) -> np.ndarray:
    """The part, below ``parts``, that looks after each id."""
    return ((ids.astype(np.uint64) * _SPREAD >> np.uint64(32)) % np.uint64(parts)).astype(np.int64)


def pack(values: np.ndarray) -> bytes:
    """64-bit numbers, byte plane by byte plane: high planes of small numbers take no room."""
    data = np.ascontiguousarray(values, dtype="<i8").view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(values).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def unpack(data: bytes) -> np.ndarray:
    size = 8 * int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], size, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, -1).T).view("<i8")[:, 0]


def schema(*columns: str) -> str:
    return ", ".join(["part long", *(f"{c} binary" for c in columns)])


def rows(parts: list[int], columns: dict[str, list[np.ndarray]]) -> pa.RecordBatch:
    """A row for each of ``parts`` with its array of every column."""
    return pa.RecordBatch.from_arrays(
        [pa.array(parts, pa.int64()),
         *(pa.array([pack(v) for v in values], pa.binary()) for values in columns.values())],
        names=["part", *columns])


def by_part(ids: np.ndarray, parts: int) -> dict[int, np.ndarray]:
    """Places of the ids of each part that has any, by ascending id."""
    part = part_of(ids, parts)
    order = np.lexsort((ids, part))
    found, starts = np.unique(part[order], return_index=True)
    return dict(zip(found.tolist(), np.split(order, starts[1:]))) if len(ids) else {}


def deal(to: str, parts: int, **columns: np.ndarray) -> pa.RecordBatch:
    """Records as rows for the parts of the ids in column ``to``."""
    places = by_part(columns[to], parts)
    return rows(list(places), {c: [v[p] for p in places.values()] for c, v in columns.items()})


def received(table: pa.Table, *columns: str) -> list[np.ndarray]:
    """The records of some rows, column by column."""
    none = np.zeros(0, dtype=np.int64)
    return [np.concatenate([none, *(unpack(v.as_py()) for v in table.column(c))]) for c in columns]
