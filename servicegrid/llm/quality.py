"""Quality rules: text statistics, and lines that too many documents of a host share.

Menus, licence lines and notices repeat across the documents of a site. Each
line with a word is hashed in a normal form (ASCII letters in lower case, digits alike,
white space ignored), and the distinct documents per host and line are counted. Lines
above the limit are removed, and a document is rejected if too little of it is
left. Copies must not turn an article into boilerplate. A document is therefore known by its
longest line that few others have, if such lines make up half of its text, and else by the
longest line besides the counted one; documents known by the same line count once. Lines
found common stand for no document, so the count is repeated without them until none is added.

Defined results: NULL or empty text has no words and fails the base rules; a NULL
source is a host of its own; columns besides doc_id, text and source are ignored. Rows equal
in these three are one document recorded again: each gets its verdict, and its lines count once.
`row_key` tells documents apart where ids are NULL or repeated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from servicegrid.llm.arrays import (
    SpanHashes, lists, mix, repeated, row_key, row_totals, stored, text_slices, unused, word_spans,
)

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MIN_LINE_DOCUMENTS = 20  # a line in fewer documents of a host is never boilerplate
MAX_LINE_SHARE = 0.001  # of the host's documents
MIN_WORDS_LEFT = 0.5  # share of a document's words outside removed lines

STATISTICS = """
    doc_id long, source string, row_key long, n_words long, word_chars long, n_symbols long, n_dup_lines long,
    n_repeat_words long, line_no array<int>, line_hash array<long>, line_words array<int>, line_first array<boolean>
"""
_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"[#*$%&|<>]"[1:-1])] = True
_NORMAL = np.arange(256, dtype=np.uint8)
_NORMAL[ord("A") : ord("Z") + 1] += 32
_NORMAL[ord("0") : ord("9") + 1] = ord("0")


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, offsets in text_slices(batch.column("text")):
            n = len(offsets) - 1
            ids = batch.column("doc_id").slice(first, n)
            hosts = batch.column("source").slice(first, n)
            keys = batch.column("row_key").slice(first, n)
            columns = _slice_statistics(data, offsets)
            yield pa.RecordBatch.from_arrays(
                [ids.cast(pa.int64()), hosts.cast(pa.string()), keys, *columns.values()], ["doc_id", "source", "row_key", *columns]
            )


def _slice_statistics(data: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
    n = len(offsets) - 1
    starts, ends, rows = word_spans(data, offsets)
    words = SpanHashes(data).of(starts, ends)
    letters = ((data & 0xC0) != 0x80) & ~np.isin(data, [0x20, *range(0x09, 0x0E)])

    # Words inside three-word windows that occur more than once in their row.
    covered = np.zeros(len(words), bool)
    if len(words) > 2:
        windows = SpanHashes(words).windows(3)
        whole = np.flatnonzero(rows[2:] == rows[:-2])
        often, _ = repeated(mix(windows[whole] ^ mix(rows[whole].astype(np.uint64))))
        for k in range(3):
            covered[whole[often] + k] = True

    # Lines with a word; a line ends at a line feed or with its row.
    breaks = np.flatnonzero(data == 0x0A)
    line_starts = np.unique(np.concatenate([offsets[:-1], breaks + 1]))
    line_starts = line_starts[line_starts < len(data)]
    next_start = np.append(line_starts[1:], len(data))
    cut = data[next_start - 1] == 0x0A if len(data) else np.zeros(0, bool)
    line_ends = next_start - cut
    line_rows = np.searchsorted(offsets, line_starts, "right") - 1
    first_word, last_word = np.searchsorted(starts, line_starts), np.searchsorted(starts, line_ends)
    line_no = np.arange(len(line_starts)) - np.searchsorted(line_rows, line_rows)
    some = last_word > first_word
    line_starts, line_ends, line_rows, line_no = line_starts[some], line_ends[some], line_rows[some], line_no[some]
    first_word, last_word = first_word[some], last_word[some]
    _, later = repeated(mix(SpanHashes(data).of(line_starts, line_ends) ^ mix(line_rows.astype(np.uint64))))
    normal = SpanHashes(SpanHashes(_NORMAL[data]).of(starts, ends)).of(first_word, last_word)
    _, again = repeated(mix(normal ^ mix(line_rows.astype(np.uint64))))
    lengths = last_word - first_word

    return {
        "n_words": pa.array(np.bincount(rows, minlength=n)),
        "word_chars": pa.array(row_totals(letters, offsets)),
        "n_symbols": pa.array(row_totals(_SYMBOLS[data], offsets)),
        "n_dup_lines": pa.array(np.bincount(line_rows[later], minlength=n)),
        "n_repeat_words": pa.array(np.bincount(rows[covered], minlength=n)),
        "line_no": lists(line_no, line_rows, n, pa.int32()),
        "line_hash": lists(normal.view(np.int64), line_rows, n, pa.int64()),
        "line_words": lists(lengths, line_rows, n, pa.int32()),
        "line_first": lists(~again, line_rows, n, pa.bool_()),
    }


def _host() -> Column:
    return F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("host")


def _common_lines(lines: DataFrame, stats: DataFrame, min_documents: int, max_share: float) -> DataFrame:
    """(host, line_hash) of the lines that too many distinct documents of a host have."""
    hosts = stats.groupBy(_host()).agg(F.count(F.lit(1)).alias("host_documents"))

    def frequent(counts: DataFrame) -> DataFrame:
        many = counts.where(F.col("n") >= min_documents).join(hosts, "host")
        return many.where(F.col("n") > max_share * F.col("host_documents")).select("host", "line_hash")

    lines = lines.where("line_first")
    # Copies included, so no other line can be common.
    shared = stored(frequent(lines.groupBy("host", "line_hash").agg(F.count(F.lit(1)).alias("n"))), "shared-lines")
    line = F.struct("line_words", "line_hash")
    pages = (
        lines.join(shared.withColumn("shared", F.lit(True)), ["host", "line_hash"], "left")
        .groupBy("host", "row_key")
        .agg(
            F.max(F.when(F.col("shared").isNull(), line)).alias("own"),
            F.sum(F.when(F.col("shared").isNull(), F.col("line_words")).otherwise(-F.col("line_words"))).alias("balance"),
            F.collect_list(F.when(F.col("shared"), line)).alias("lines"),
        )
        .where(F.size("lines") > 0)
    )
    pages = stored(pages, "pages-with-shared-lines")
    found = None
    while True:
        ranked = F.sort_array(F.filter(F.concat("lines", F.array("own")), lambda x: x.isNotNull()), asc=False)
        each = pages.select("host", "own", "balance", ranked.alias("ranked"), F.explode("lines").alias("line"))
        longest, second = F.get("ranked", F.lit(0))["line_hash"], F.get("ranked", F.lit(1))["line_hash"]
        other = F.when(longest != F.col("line.line_hash"), longest).otherwise(second)
        context = F.when(F.col("balance") >= 0, F.col("own.line_hash")).otherwise(other)
        counts = (
            each.select("host", F.col("line.line_hash").alias("line_hash"), context.alias("context")).distinct()
            .groupBy("host", "line_hash").agg(F.count(F.lit(1)).alias("n"))
        )
        more = stored(frequent(counts), "common-lines")
        found = more if found is None else found.union(more)
        if more.isEmpty():
            return found
        # Lines already found no longer stand for a document.
        left = pages.select("host", "row_key", "own", "balance", F.explode("lines").alias("line"))
        left = left.withColumn("line_hash", F.col("line.line_hash")).join(more, ["host", "line_hash"], "left_anti")
        pages = stored(left.groupBy("host", "row_key", "own", "balance").agg(F.collect_list("line").alias("lines")), "pages-left")


def line_quality(
    docs: DataFrame,
    min_line_documents: int = MIN_LINE_DOCUMENTS,
    max_line_share: float = MAX_LINE_SHARE,
    min_words_left: float = MIN_WORDS_LEFT,
) -> DataFrame:
    """One row per document: statistics, `removed_lines` (numbers from 0) and the verdict `kept`."""
    key = row_key("doc_id", "source", "text").alias("row_key")
    narrow = docs.select(F.col("doc_id").cast("long"), "text", F.col("source").cast("string"), key)
    stats = stored(narrow.mapInArrow(_statistics, STATISTICS), "line-statistics")
    lines = stats.select(
        "row_key", _host(),
        F.explode(F.arrays_zip("line_no", "line_hash", "line_words", "line_first")).alias("line"),
    ).select("row_key", "host", "line.*")
    common = _common_lines(lines, stats, min_line_documents, max_line_share)
    removed = (
        lines.join(common, ["host", "line_hash"])
        .select("row_key", "line_no", "line_words").distinct()  # a document can be recorded more than once
        .groupBy("row_key")
        .agg(F.sort_array(F.collect_list("line_no")).alias("removed_lines"), F.sum("line_words").alias("removed_words"))
    )
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    left = F.col("n_words") - F.coalesce("removed_words", F.lit(0))
    return (
        stats.drop("source", "line_no", "line_hash", "line_words", "line_first")
        .join(removed, "row_key", "left")
        .withColumn("base_failed", base_failed)
        .withColumn("kept", ~F.col("base_failed") & (left >= min_words_left * F.col("n_words")))
        .withColumn("removed_lines", F.coalesce("removed_lines", F.array().cast("array<int>")))
        .withColumn("removed_words", F.coalesce("removed_words", F.lit(0)).cast("long"))
    )


def without_common_lines(docs: DataFrame, quality: DataFrame) -> DataFrame:
    """The documents that `quality` keeps, without their removed lines; equal rows stay as many as they are."""
    key, removed = unused(docs, "key", "removed")
    verdicts = quality.where("kept").groupBy(F.col("row_key").alias(key)).agg(F.first("removed_lines").alias(removed))
    lines = F.filter(F.split("text", "\n", -1), lambda line, i: ~F.array_contains(removed, i))
    text = F.when(F.size(removed) > 0, F.array_join(lines, "\n")).otherwise(F.col("text"))
    keyed = docs.withColumn(key, row_key("doc_id", "source", "text"))
    return keyed.join(verdicts, key).withColumn("text", text).select(docs.columns)
