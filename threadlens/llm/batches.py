"""Helpers for operators that work on whole columns of text inside a task.

Texts arrive as Arrow columns. They are cut into slices of bounded size, so that memory
follows the slice and the longest single text, never the number of rows in a batch.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SLICE_BYTES = 1 << 18
BATCH_ROWS = 2_000
SPACES = b" \t\n\x0b\x0c\r"
_BASE = 0x9E3779B97F4A7C15


def short_batches(spark: SparkSession) -> None:
    """Send fewer rows at a time to Python from now on, unless the session already does. Spark
    counts rows, not bytes, and its usual number is meant for rows much shorter than texts."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= BATCH_ROWS:
        spark.conf.set(setting, BATCH_ROWS)


_trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it


def free_memory() -> None:
    """Return memory no longer in use to the system. Spark keeps Python workers for later
    stages, and idle ones would hold it beside those that work."""
    pa.default_memory_pool().release_unused()
    if _trim:
        _trim(0)


def frugal(step: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """A step over batches that frees its memory when it ends."""
    def run(batches: Iterator) -> Iterator:
        yield from step(batches)
        free_memory()

    return run


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column end to end, and the offset at which each row
    starts (one more than rows). A null counts as an empty text."""
    free_memory()
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64)[column.offset:column.offset + len(column) + 1] \
        if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def each_text(column: pa.Array) -> Iterator[bytes]:
    """The UTF-8 bytes of every row, one after the other; a null counts as empty."""
    for text in column.cast(pa.large_binary()):
        yield text.as_py() or b""
    free_memory()


def slices(offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges that hold at most about ``limit`` bytes each, or one longer text."""
    rows = len(offsets) - 1
    cuts = np.flatnonzero(np.diff(offsets[:-1] // limit)) + 1 if rows else []
    edges = [0, *np.asarray(cuts).tolist(), rows]
    for first, last in zip(edges, edges[1:]):
        if last > first:
            yield first, last


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all their bits depend on each other."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def _grow_powers(size: int) -> None:
    global _powers, _inverses
    if len(_powers) < size:
        steps = np.full(size, _BASE, np.uint64)
        steps[0] = 1
        _powers = np.cumprod(steps, dtype=np.uint64)
        steps[1:] = pow(_BASE, -1, 1 << 64)
        _inverses = np.cumprod(steps, dtype=np.uint64)


def word_spans(data: np.ndarray, offsets: np.ndarray,
               table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of many texts, and where each word starts and ends.

    ``table`` maps each of the 256 byte values to the byte that counts, or to 0 where it
    separates words. The same word gives the same hash in every process.
    """
    data = table[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = data != 0
    begins = inside[1:-1] & ~inside[:-2]
    filled = offsets[:-1][np.diff(offsets) > 0]
    begins[filled] = inside[1:-1][filled]
    ends = inside[1:-1] & ~inside[2:]
    lasts = filled[1:] - 1
    ends[lasts] = inside[1:-1][lasts]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    _grow_powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers[:len(data)], out=sums[1:])
    return mix((sums[stops] - sums[starts]) * _inverses[starts]), starts, stops


def word_hashes(data: np.ndarray, offsets: np.ndarray,
                table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of ``word_spans``, and the number of words up to each text."""
    hashes, starts, _ = word_spans(data, offsets, table)
    return hashes, np.searchsorted(starts, offsets)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
