"""Stretches of text that repeat themselves word for word, and texts without them.

A run is a stretch of consecutive words with a smallest period q (words q apart are
equal) of at least `MIN_WORDS` words and `MIN_REPEATS` periods, as long as it can be.

The search reads the words once, in order. A word that occurred `lag` words earlier in
the same context lengthens the match on that diagonal; a diagonal that is not lengthened
has ended, and emits a run at once if the match is long enough. Only few diagonals are
looked at: a run of period q repeats every context of q or more words exactly q words
later, so the nearest earlier occurrence of a word's context gives the lag. Contexts of
4, 8, 16, ... words find the periods up to 4, from 5 to 8, from 9 to 16, and so on; hashes
drop words whose context occurs once, which is nearly all of them in ordinary prose.
Work therefore grows with the length of a text, whatever it repeats.

Defined results: a NULL, empty or blank text has no runs and an empty collapsed text.
Every input row gives one output row, rows with equal or NULL ids included; other columns
are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from servicegrid.llm.arrays import SpanHashes, gather, mix, strings, text_slices, word_spans

MIN_WORDS = 6
MIN_REPEATS = 4
FIRST_CONTEXT = 4  # words; a run of any period has a match of this length

RUN = StructType([StructField(name, LongType()) for name in ("start", "length", "period")])
_RUNS = pa.list_(pa.struct([(name, pa.int64()) for name in RUN.fieldNames()]))


def _matches(words: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(word, lag, first word of the context) where a context of fitting length ended `lag` words before."""
    hashes = SpanHashes(words)
    sizes = np.bincount(rows)
    places = np.arange(len(words)) - (np.cumsum(sizes) - sizes)[rows]  # of each word in its text
    found = []
    shorter, context = 0, FIRST_CONTEXT
    left = np.arange(len(words))
    while True:
        # A run of a period above `shorter` needs that many words.
        left = left[(places[left] >= context - 1) & (sizes[rows[left]] >= MIN_REPEATS * (shorter + 1))]
        if not len(left):
            break
        keys = mix(hashes.of(left - context + 1, left + 1) ^ mix(rows[left].astype(np.uint64)))
        order = np.argsort(keys, kind="stable")
        same = keys[order][1:] == keys[order][:-1]
        before, after = left[order[:-1][same]], left[order[1:][same]]
        lags = after - before
        fit = (lags > shorter) & (lags <= context)
        found.append((after[fit], lags[fit], after[fit] - context + 1))
        left = np.union1d(before, after)
        shorter, context = context, 2 * context
    if not found:
        return (np.zeros(0, np.int64),) * 3
    ends, lags, firsts = (np.concatenate(parts) for parts in zip(*found))
    order = np.argsort(ends, kind="stable")
    return ends[order], lags[order], firsts[order]


def find_runs(words: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """(start, length, period) of every run, by start and period; `words` are hashes, sorted by row."""
    runs: list[tuple[int, int, int]] = []
    active: dict[int, tuple[int, int]] = {}  # lag -> first word of the run, last word matched

    def end(lag: int) -> None:
        start, last = active.pop(lag)
        length = last + 1 - start
        if length >= max(MIN_WORDS, MIN_REPEATS * lag):
            runs.append((start, length, lag))

    now = -1
    for word, lag, first in zip(*(column.tolist() for column in _matches(words, rows))):
        if word != now:
            for ended in [k for k, (_, last) in active.items() if last < word - 1]:
                end(ended)
            now = word
        start = active[lag][0] if lag in active else first - lag
        active[lag] = (start, word)
    for lag in list(active):
        end(lag)
    found = np.array(runs, np.int64).reshape(-1, 3)
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _collapse(data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
    n = len(offsets) - 1
    starts, ends, rows = word_spans(data, offsets)
    runs = find_runs(SpanHashes(data).of(starts, ends), rows)
    # Words that repeat the first period of a run go.
    edges = np.zeros(len(starts) + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    kept = np.flatnonzero(np.cumsum(edges[:-1]) == 0)
    starts, lengths, kept_rows = starts[kept], (ends - starts)[kept] + 1, rows[kept]
    # One space after every word but the last of a text.
    text = gather(np.append(data, np.uint8(0x20)), starts, lengths)
    word_ends = np.cumsum(lengths)
    text[word_ends - 1] = 0x20
    last = np.searchsorted(kept_rows, np.arange(n), "right")
    some = np.diff(last, prepend=0) > 0
    text = np.delete(text, word_ends[last[some] - 1] - 1)
    row_ends = np.concatenate([[0], word_ends])[last] - np.cumsum(some)

    first_word = np.searchsorted(rows, np.arange(n))
    run_rows = rows[runs[:, 0]] if len(runs) else np.zeros(0, np.int64)
    runs[:, 0] -= first_word[run_rows]
    bounds = np.searchsorted(run_rows, np.arange(n + 1)).astype(np.int32)
    columns = [pa.array(runs[:, k]) for k in range(3)]
    listed = pa.ListArray.from_arrays(pa.array(bounds), pa.StructArray.from_arrays(columns, RUN.fieldNames()))
    return [pa.array(np.bincount(rows, minlength=n)), listed.cast(_RUNS), strings(text, row_ends)]


def collapse_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, runs, text): the runs of every text, and its words without their repeats.

    `runs` holds (start, length, period), words numbered from 0, by start and period. The
    new text keeps the first period of each run and joins its words by one space.
    """
    schema = StructType([
        docs.schema["doc_id"], StructField("n_words", LongType()), StructField("runs", ArrayType(RUN)),
        StructField("text", StringType()),
    ])

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_slices(batch.column("text")):
                ids = batch.column("doc_id").slice(first, len(offsets) - 1)
                yield pa.RecordBatch.from_arrays([ids, *_collapse(data, offsets)], schema.fieldNames())

    return docs.select("doc_id", "text").mapInArrow(collapse, schema)


def strongest_run(runs: str = "runs") -> Column:
    """The run with the greatest exact length / period, the first of equal ones; NULL without runs."""
    def stronger(best: Column, run: Column) -> Column:
        return best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"])

    return F.aggregate(runs, F.lit(None).cast(RUN), lambda best, run: F.when(stronger(best, run), run).otherwise(best))
