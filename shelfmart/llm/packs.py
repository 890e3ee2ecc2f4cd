"""Packs: compressed blocks of successive documents, for operators that move whole texts more than once.

A pack is a row that holds the texts of many documents as one compressed value and every other column as a
list. It costs about half as much to store and shuffle as the documents themselves, and numpy can work on all
its texts at once.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfmart.llm.storage import saved
from shelfmart.llm.words import slices

Change = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def compress(data: bytes) -> bytes:
    return pa.compress(data, "zstd", asbytes=True)


def decompress(data: bytes, size: int) -> bytes:
    return pa.decompress(data, size, "zstd", asbytes=True) if size else b""


def spread(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For groups of these sizes in a row: each member's group, and its place in the group."""
    group = np.repeat(np.arange(len(sizes)), sizes)
    return group, np.arange(len(group)) - (np.cumsum(sizes) - sizes)[group]


def pack(batches: Iterator[pa.RecordBatch], pack_bytes: int, change: Change | None = None) -> Iterator[pa.RecordBatch]:
    """Compress successive rows into packs of about ``pack_bytes`` of text; a longer text has its own.

    ``change`` may replace the texts' bytes, given with the places where texts begin.
    """
    def packed() -> pa.RecordBatch:
        rows, sizes, data = (list(column) for column in zip(*parts))
        sizes = np.concatenate(sizes)
        lists = {name: pa.ListArray.from_arrays([0, len(sizes)], pa.concat_arrays([r.column(name) for r in rows])) for name in rows[0].schema.names if name != "text"}
        return pa.record_batch({"pack": [int.from_bytes(os.urandom(8), "little", signed=True)], "n_bytes": [int(sizes.sum())], "sizes": [sizes], "data": [compress(b"".join(data))]} | lists)

    parts, size = [], 0
    for batch in batches:
        for part in slices(batch.column("text"), pack_bytes // 4):
            if parts and size + len(part.data) > pack_bytes:
                yield packed()
                parts, size = [], 0
            data, offsets = change(part.data, part.offsets) if change else (part.data, part.offsets)
            parts.append((batch.slice(part.first, len(part.offsets) - 1), np.diff(offsets), data.tobytes()))
            size += len(part.data)
    if parts:
        yield packed()


def saved_packs(docs: DataFrame, pack_bytes: int, change: Change | None = None) -> DataFrame:
    """All of ``docs`` (text and other columns) as packs: pack (an id), n_bytes, sizes, data, and a list for each other column."""
    lists = ", ".join(f"{name} array<{kind}>" for name, kind in docs.dtypes if name != "text")
    return saved(docs.mapInArrow(lambda batches: pack(batches, pack_bytes, change), f"pack long, n_bytes long, sizes array<long>, data binary, {lists}"), "packs")


def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, np.ndarray, np.ndarray]]:
    """Each pack's row, its texts' bytes, and where the texts begin (and the last one ends)."""
    for batch in batches:
        for place in range(batch.num_rows):
            row = batch.slice(place, 1).to_pylist()[0]
            yield row, np.frombuffer(decompress(row["data"], row["n_bytes"]), np.uint8), np.append(0, np.cumsum(row["sizes"], dtype=np.int64))
