"""Text columns as numpy arrays: bytes, words, lines and hashes of their spans.

The Python stages of this package receive Arrow batches and work on whole slices
of a batch at once: the UTF-8 bytes of many rows end to end, with the offset of
each row. Slices stay small, so memory does not depend on the batch size; one text
longer than a slice forms a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from servicegrid.config import run_dir

SLICE_BYTES = 1 << 20
# Space, tab, line feed, vertical tab, form feed and carriage return.
SEPARATORS = np.zeros(256, dtype=bool)
SEPARATORS[[0x20, *range(0x09, 0x0E)]] = True

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {_BASE: np.ones(1, np.uint64), _BASE_INVERSE: np.ones(1, np.uint64)}


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` as a table in the cluster's shared folder and return a scan of it.

    This cuts the lineage: a lost executor costs a reread of the table, never a
    second run of the stages before it.
    """
    path = f"{run_dir(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_key(*columns: str) -> Column:
    """A number that rows share if they are equal in these columns, NULL included.

    It joins results back to the rows they came from where ids may be NULL or repeated.
    """
    return F.xxhash64(*[part for c in columns for part in (F.col(c).isNull(), F.col(c))])


def unused(df: DataFrame, *names: str) -> list[str]:
    """The names, each with underscores before it until no column of `df` has it."""
    taken = {c.lower() for c in df.columns}
    free = []
    for name in names:
        while name.lower() in taken:
            name = f"_{name}"
        taken.add(name.lower())
        free.append(name)
    return free


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, row offsets) of consecutive rows; NULL counts as empty."""
    texts = column.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    _, ends, data = texts.buffers()
    offsets = np.frombuffer(ends, np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _power_table(base: int, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


class SpanHashes:
    """64-bit hashes of any spans of one sequence, each in constant time.

    Equal spans have equal hashes wherever they stand; different spans share one
    with a chance of about 2**-60.
    """

    def __init__(self, values: np.ndarray):
        n = len(values)
        self._inverse = _power_table(_BASE_INVERSE, n + 1)
        self._sums = np.zeros(n + 1, np.uint64)
        terms = (values.astype(np.uint64) + np.uint64(1)) * _power_table(_BASE, n)
        np.cumsum(terms, out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts])

    def windows(self, size: int) -> np.ndarray:
        """Hashes of all spans of `size` values, by start."""
        n = len(self._sums) - size
        if n <= 0:
            return np.zeros(0, np.uint64)
        return mix((self._sums[size:] - self._sums[:n]) * self._inverse[:n])


def word_spans(
    data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = SEPARATORS
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and rows of the words: runs without separators that stay in one row."""
    inside = ~separators[data]
    edges = np.zeros(len(data) + 1, bool)  # a word may begin or end here
    edges[offsets] = True
    before = np.concatenate([[False], inside])
    after = np.concatenate([inside, [False]])
    starts = np.flatnonzero(after & (~before | edges))
    ends = np.flatnonzero(before & (~after | edges))
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


def row_totals(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of a per-byte array over each row."""
    sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: does it occur more than once, and is this a later occurrence?"""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    often, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    often[order[1:]] = same
    later[order[1:]] = same
    often[order[:-1]] |= same
    return often, later


def lists(values: np.ndarray, rows: np.ndarray, n: int, kind: pa.DataType) -> pa.Array:
    """A list column of `n` rows from values sorted by row."""
    ends = np.searchsorted(rows, np.arange(n + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values, kind))


def gather(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The bytes of the given spans, end to end."""
    before = np.cumsum(lengths) - lengths
    places = np.repeat(starts - before, lengths)
    return data[places + np.arange(len(places))]


def strings(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    """A text column from UTF-8 bytes end to end and the place where each row ends."""
    offsets = np.concatenate([[0], ends]).astype(np.int64)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.large_string(), len(ends), buffers).cast(pa.string())
