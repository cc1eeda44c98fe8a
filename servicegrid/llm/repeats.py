"""Exact removal of repeated passages with suffix arrays.

A byte goes if a string of `span` bytes that covers it also starts anywhere else, in
another document or the same one. Texts are compared as UTF-8 bytes, never across
documents.

Sorting every suffix of a corpus would be wasteful, and merging every pair of shards
quadratic, so shards are cut by content. Each string of `span` bytes is filed under its
anchor, the 50-gram in it with the least hash; equal strings have equal anchors. Only
anchors seen twice matter, and only one copy of each window of text around them. The
windows of an anchor meet in one shard, which builds its suffix array by
Larsson-Sadakane refinement and the common prefixes by Kasai's scan, and reports
which strings have a neighbour that shares `span` bytes. If an anchor has so many
different windows that they would not fit a shard, hashes of their strings are
counted across tasks instead.

Defined results: NULL text counts as empty; texts shorter than `span` bytes stay whole. Every
row counts as a document, so a long text recorded twice goes from both rows. `row_key` tells
rows apart where ids are NULL or repeated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servicegrid.llm.arrays import SpanHashes, lists, mix, row_key, stored, text_slices, unused

SPAN = 200
GRAM = 50
SHARD_BYTES = 2 << 20  # a suffix array takes about a hundred times as much memory
SHARD_WINDOWS = 20_000

ANCHORS = "row_key long, anchor long, window long, start int, starts int"


def anchors_of(data: np.ndarray, offsets: np.ndarray, span: int, gram: int) -> tuple[np.ndarray, ...]:
    """(row, anchor, window, start, starts): runs of string starts that share an anchor.

    `start` counts from the begin of the row; `window` is a hash of all bytes of the run's strings.
    """
    n = len(data) - span + 1
    hashes = SpanHashes(data)
    grams = hashes.windows(gram)
    if n <= 0:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    # Least gram in each window of `width` starts; the place in the low bits settles ties to the left.
    width = span - gram + 1
    marked = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    padded = np.full(-(-len(marked) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(marked)] = marked
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(blocks, axis=1).ravel()
    place = (np.minimum(ahead[:n], behind[width - 1 : width - 1 + n]) & np.uint64(0xFFFFFFFF)).astype(np.int64)

    # Strings must end in the row where they start.
    valid = np.ones(n + 1, bool)
    valid[n] = False
    for end in offsets[1:-1]:
        valid[max(0, end - span + 1) : end] = False
    first = valid[:-1].copy()
    first[1:] &= (place[1:] != place[:-1]) | ~valid[: n - 1]
    begins = np.flatnonzero(first)
    stops = np.flatnonzero(valid[:-1] & (np.append(first[1:], True) | ~valid[1:])) + 1
    rows = np.searchsorted(offsets, begins, "right") - 1
    windows = hashes.of(begins, stops + span - 1)
    return rows, grams[place[begins]], windows, begins - offsets[rows], stops - begins


def suffix_array(text: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Positions of `text` in the order of their suffixes; `left` counts the bytes to the end of each one's window.

    Every window ends in a terminator of its own, so suffixes never run into the next
    window. After a first sort by seven bytes, only groups of equal suffixes are sorted
    again, by the rank of what follows; the compared length doubles each time.
    """
    n = len(text)
    wide = np.concatenate([text, np.zeros(8, np.uint8)]).astype(np.uint64)
    for step in (1, 2, 4):
        wide = (wide[:-step] << np.uint64(8 * step)) | wide[step:]
    wide = np.append(wide, np.zeros(max(0, n - len(wide)), np.uint64))[:n]
    known = np.minimum(left, 7).astype(np.uint64)
    keys = (wide >> (np.uint64(64) - known * np.uint64(8))) << (np.uint64(64) - known * np.uint64(8)) | known
    order = np.argsort(keys)
    ended = left[order] < 7
    tails = order[ended]
    order[ended] = tails[np.lexsort((tails, keys[tails]))]
    new = np.ones(n, bool)
    new[1:] = (keys[order[1:]] != keys[order[:-1]]) | ended[1:]
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    length = 7
    open_places = np.arange(n)
    while True:
        alone = new & np.append(new[1:], True)
        open_places, places = open_places[~alone], order[open_places[~alone]]
        if not len(places):
            return order
        following = np.where(left[places] == length, places - n, rank[np.minimum(places + length, n - 1)])
        keys = rank[places] * (2 * n) + following + n
        within = np.argsort(keys)
        places, keys = places[within], keys[within]
        order[open_places] = places
        new = np.ones(len(places), bool)
        new[1:] = keys[1:] != keys[:-1]
        rank[places] = open_places[np.maximum.accumulate(np.where(new, np.arange(len(places)), 0))]
        length *= 2


def common_prefixes(text: np.ndarray, left: np.ndarray, before: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Length of the prefix that each suffix shares with the one before it in the suffix array.

    Kasai's scan: from one suffix of a window to the next, the length drops by one at
    most. All windows are scanned side by side.
    """
    n = len(text)
    lengths = np.zeros(n, np.int64)
    sizes = left[begins]
    begins = begins[np.argsort(-sizes, kind="stable")]
    sizes = np.sort(sizes)[::-1]
    shared = np.zeros(len(begins), np.int64)
    for step in range(int(sizes[0]) if len(sizes) else 0):
        running = int(np.searchsorted(-sizes, -step, "left"))
        here = begins[:running] + step
        other = before[here]
        shared = np.maximum(shared[:running] - 1, 0)
        limit = np.where(other >= 0, np.minimum(left[here], left[other]), 0)
        growing = np.flatnonzero(shared < limit)
        while len(growing):
            at = shared[growing]
            growing = growing[text[here[growing] + at] == text[other[growing] + at]]
            shared[growing] += 1
            growing = growing[shared[growing] < limit[growing]]
        lengths[here] = shared
    return lengths


def repeated_starts(windows: list[bytes], copies: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(window, first start, end) of the runs of starts whose string occurs elsewhere."""
    text = np.frombuffer(b"".join(windows), np.uint8)
    sizes = np.array([len(w) for w in windows], np.int64)
    ends = np.cumsum(sizes)
    owner = np.repeat(np.arange(len(windows)), sizes)
    left = ends[owner] - np.arange(len(text))
    order = suffix_array(text, left)
    before = np.full(len(text), -1, np.int64)
    before[order[1:]] = order[:-1]
    found = np.flatnonzero(common_prefixes(text, left, before, ends - sizes) >= span)
    flags = np.zeros(len(text) + 1, bool)
    flags[found] = flags[before[found]] = True
    flags[:-1] |= (copies[owner] > 1) & (left >= span)
    edge = np.ones(len(text) + 1, bool)
    edge[1:-1] = owner[1:] != owner[:-1]
    first = np.flatnonzero(flags[:-1] & (edge[:-1] | ~np.append(False, flags[:-2])))
    last = np.flatnonzero(flags[:-1] & (edge[1:] | ~flags[1:]))
    return owner[first], first - (ends - sizes)[owner[first]], last + 1 - (ends - sizes)[owner[first]]


def _find_anchors(span: int, gram: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_slices(batch.column("text")):
                keys = batch.column("row_key").slice(first, len(offsets) - 1).to_numpy(zero_copy_only=False)
                rows, anchors, windows, start, starts = anchors_of(data, offsets, span, gram)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(keys[rows], pa.int64()), pa.array(anchors.view(np.int64)), pa.array(windows.view(np.int64)),
                        pa.array(start, pa.int32()), pa.array(starts, pa.int32()),
                    ],
                    ["row_key", "anchor", "window", "start", "starts"],
                )

    return find


def _cut_windows(span: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = batch.filter(batch.column("wanted").is_valid())
            for text, rows in zip(wanted.column("text"), wanted.column("wanted").to_pylist()):
                data = text.as_buffer()
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([r["anchor"] for r in rows], pa.int64()), pa.array([r["window"] for r in rows], pa.int64()),
                        pa.array([r["copies"] for r in rows], pa.int64()), pa.array([r["shards"] for r in rows], pa.int64()),
                        pa.array([data[r["start"] : r["start"] + r["starts"] + span - 1].to_pybytes() for r in rows], pa.binary()),
                    ],
                    ["anchor", "window", "copies", "shards", "bytes"],
                )

    return cut


def _search_shards(span: int, shard_bytes: int):
    """Suffix arrays over the windows of whole anchors, a few megabytes at a time."""

    def ranges(table: pa.Table) -> pa.RecordBatch:
        rows, first, end = repeated_starts(table.column("bytes").to_pylist(), table.column("copies").to_numpy(), span)
        keys = [table.column(c).to_numpy()[rows] for c in ("anchor", "window")]
        return pa.RecordBatch.from_arrays(
            [*map(pa.array, keys), pa.array(first, pa.int32()), pa.array(end, pa.int32())], ["anchor", "window", "first", "end"]
        )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            waiting = table if waiting is None else pa.concat_tables([waiting, table])
            while waiting.num_rows and waiting.column("bytes").nbytes > shard_bytes:
                anchors = waiting.column("anchor").to_numpy()
                sizes = np.cumsum([len(b.as_buffer()) for b in waiting.column("bytes")])
                wanted = int(np.searchsorted(sizes, shard_bytes))
                # End the shard before the anchor that crosses the limit, or after it if it is the first.
                cut = int(np.searchsorted(anchors, anchors[min(wanted, len(anchors) - 1)]))
                cut = cut or int(np.searchsorted(anchors, anchors[0], "right"))
                if cut == len(anchors):
                    break
                yield ranges(waiting.slice(0, cut))
                waiting = waiting.slice(cut)
        if waiting is not None and waiting.num_rows:
            yield ranges(waiting)

    return search


def _hash_strings(span: int):
    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_slices(batch.column("bytes")):
                n = len(offsets) - 1
                sizes = np.diff(offsets) - span + 1
                rows = np.repeat(np.arange(n), sizes)
                at = np.arange(len(rows)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                strings = SpanHashes(data).of(offsets[rows] + at, offsets[rows] + at + span)
                kept = [batch.column(c).slice(first, n) for c in ("anchor", "window", "copies")]
                yield pa.RecordBatch.from_arrays(
                    [*kept, lists(strings.view(np.int64), rows, n, pa.int64())], ["anchor", "window", "copies", "strings"]
                )

    return hashes


def _remove(span: int, whole_characters: bool):
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, kept, sizes = [], [], []
            for text, ranges in zip(batch.column("text"), batch.column("ranges")):
                data = np.frombuffer(text.as_buffer() or b"", np.uint8)
                spans = np.zeros((0, 2), np.int64)
                if ranges.is_valid:
                    steps = np.zeros(len(data) + 1, np.int64)
                    np.add.at(steps, ranges.values.field("first").to_numpy(), 1)
                    np.add.at(steps, ranges.values.field("end").to_numpy() + span - 1, -1)
                    gone = np.cumsum(steps[:-1]) > 0
                    spans = np.flatnonzero(np.diff(gone, prepend=False, append=False)).reshape(-1, 2)
                    data = data[~gone]
                sizes.append(len(text.as_buffer() or b""))
                removed.append([{"first": a, "end": b} for a, b in spans.tolist()])
                left = data.tobytes()
                kept.append(left.decode("utf-8", "ignore").encode() if whole_characters else left)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"), batch.column("row_key"), pa.array(sizes, pa.int64()),
                    pa.array(removed, pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))), pa.array(kept, pa.binary()),
                ],
                ["doc_id", "row_key", "n_bytes", "removed", "kept_bytes"],
            )

    return remove


def remove_repeats(
    docs: DataFrame, span: int = SPAN, gram: int = GRAM,
    shard_bytes: int = SHARD_BYTES, shard_windows: int = SHARD_WINDOWS, whole_characters: bool = False,
) -> DataFrame:
    """(doc_id, row_key, n_bytes, removed, kept_bytes): removed byte ranges and what is left of each document.

    With `whole_characters`, what a cut leaves of a split character goes too.
    """
    text = F.coalesce("text", F.lit("")).cast("binary").alias("text")
    texts = docs.select(F.col("doc_id").cast("long"), row_key("doc_id", "text").alias("row_key"), text)
    anchors = texts.mapInArrow(_find_anchors(span, gram), ANCHORS)
    # An anchor whose windows are all alike needs no search: they repeat as they are.
    often = (
        anchors.groupBy("anchor")
        .agg(F.count(F.lit(1)).alias("n"), F.min("window").alias("low"), F.max("window").alias("high"))
        .where("n > 1").select("anchor", (F.col("low") == F.col("high")).alias("alike"))
    )
    seen = stored(anchors.join(often, "anchor"), "anchors")

    different = seen.where("not alike").groupBy("anchor", "window").agg(
        F.min(F.struct("row_key", "start", "starts")).alias("at"), F.count(F.lit(1)).alias("copies")
    )
    shards = different.groupBy("anchor").agg(F.ceil(F.count(F.lit(1)) / shard_windows).alias("shards"))
    wanted = (
        different.join(shards, "anchor").groupBy(F.col("at.row_key").alias("row_key"))
        .agg(F.collect_list(F.struct("anchor", "window", "copies", "shards", "at.start", "at.starts")).alias("wanted"))
    )
    # Both joins with the texts are outer joins of the same shape, so Spark shuffles the texts once.
    windows = stored(
        texts.join(wanted, "row_key", "left")
        .mapInArrow(_cut_windows(span), "anchor long, window long, copies long, shards long, bytes binary"),
        "windows",
    )
    small = windows.where("shards = 1").repartition("anchor").sortWithinPartitions("anchor")
    found = small.mapInArrow(_search_shards(span, shard_bytes), "anchor long, window long, first int, end int")
    strings = (
        windows.where("shards > 1")
        .mapInArrow(_hash_strings(span), "anchor long, window long, copies long, strings array<long>")
        .select("anchor", "window", "copies", F.posexplode("strings").alias("first", "string"))
    )
    twice = strings.groupBy("string").agg(F.sum("copies").alias("n")).where("n > 1").select("string")
    found = found.union(strings.join(twice, "string").selectExpr("anchor", "window", "first", "first + 1"))

    ranges = (
        seen.where("alike").selectExpr("row_key", "start first", "start + starts end")
        .union(
            seen.where("not alike").join(found, ["anchor", "window"])
            .selectExpr("row_key", "start + first", "start + end")
        )
        .groupBy("row_key").agg(F.collect_list(F.struct("first", "end")).alias("ranges"))
    )
    return texts.join(ranges, "row_key", "left").mapInArrow(
        _remove(span, whole_characters), "doc_id long, row_key long, n_bytes long, removed array<struct<first:long,end:long>>, kept_bytes binary"
    )


def without_repeats(docs: DataFrame) -> DataFrame:
    """`docs` with repeated passages cut from the text."""
    cut = remove_repeats(docs, whole_characters=True).where(F.size("removed") > 0)
    key, new_text = unused(docs, "key", "new_text")
    cut = cut.groupBy(F.col("row_key").alias(key)).agg(F.first(F.col("kept_bytes").cast("string")).alias(new_text))
    keyed = docs.withColumn(key, row_key("doc_id", "text"))
    return keyed.join(cut, key, "left").withColumn("text", F.coalesce(new_text, "text")).select(docs.columns)
