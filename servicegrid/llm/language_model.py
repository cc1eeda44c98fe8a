"""Data selection by cross-entropy difference between two matched n-gram models.

A target model is counted on chosen documents and a background model on all documents.
Both are interpolated bigram models over one shared vocabulary: all words of the corpus, in
lower case. A document's score is its mean loss per word under the background model
minus that under the target model: the higher, the more it reads like the target. A
document's own words are taken out of the models that score it, so target documents have no
advantage over unseen ones.

Every word and every pair has a count of its own however large the corpus is, and no task has
to hold them all. Documents are handled in slices. A slice counts its distinct n-grams and
sends them to the parts of a distributed table, by hash; a part adds up the counts of all
slices and returns to each the sums of its n-grams. An n-gram that every document has
is one entry for each slice.

Target documents can be named by a table of ids. It is matched with the ids in the slices, so
texts stay where they are, however many ids there are.

Defined results: a text without words (NULL, empty) has no tokens and a NULL score; with
an empty target that model is uniform, so scores only reflect the background.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from servicegrid.llm.arrays import SpanHashes, gather, mix, stored, text_slices, word_spans

SLICE_BYTES = 8 << 20  # of text whose n-grams are counted together
PART_NGRAMS = 1 << 21  # n-grams that all slices together send to one part of the table
PAIR_WEIGHT = 0.6  # of the pair estimate, against the single-word estimate
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_FIRST = np.uint64(0xD6E8FEB86659FD93)
# Each n-gram is counted in both models, and each word also as the context of the next one.
COUNTS = ["target", "background", "target_contexts", "background_contexts"]

# `vocabulary` has the steps between the sorted hashes of the slice's words, after a 0 for the begin of a text; `words` are
# places in it. Both are packed.
# `targets` has the places of the target documents in the slice.
SLICES = """
    slice long, doc_ids array<long>, targets array<int>, sizes array<int>, n_words long, n_vocabulary long,
    vocabulary binary, words binary
"""


def _row(values: np.ndarray | pa.Array, kind: pa.DataType) -> pa.Array:
    """A list column with one row."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values, kind))


def _flat(column: pa.ChunkedArray) -> np.ndarray:
    """The items of all lists of a column, end to end."""
    return np.concatenate([np.zeros(0, np.int64), *(c.flatten().to_numpy(zero_copy_only=False) for c in column.chunks)])


def _packed(numbers: np.ndarray) -> bytes:
    """Whole numbers by rank of their bytes, since the high ones are mostly alike, and compressed."""
    planes = np.ascontiguousarray(numbers.astype(np.int64).view(np.uint8).reshape(-1, 8).T)
    return pa.compress(planes, codec="zstd", asbytes=True)


def _unpacked(packed: bytes, n: int) -> np.ndarray:
    if n == 0:
        return np.zeros(0, np.int64)
    planes = np.frombuffer(pa.decompress(packed, 8 * n, codec="zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, n).T).view(np.int64).ravel()


def _all_unpacked(table: pa.Table, column: str) -> np.ndarray:
    """The numbers of all rows, end to end."""
    return np.concatenate([_unpacked(p.as_py(), n.as_py()) for p, n in zip(table.column(column), table.column("n"))])


def _hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash and row of each word. Texts are hashed a few at a time, since that takes some 50 times their size."""
    hashes, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for first, data, offsets in text_slices(texts):
        starts, ends, rows = word_spans(data, offsets)
        hashes.append(SpanHashes(_LOWER[data]).of(starts, ends))
        places.append(first + rows)
    return np.concatenate(hashes), np.concatenate(places)


def _word_slices(docs: DataFrame, slice_bytes: int) -> DataFrame:
    """Documents as word numbers, one row for each slice."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for first, _, offsets in text_slices(batch.column("text"), slice_bytes):
                n = len(offsets) - 1
                hashes, rows = _hashed_words(batch.column("text").slice(first, n))
                vocabulary, words = np.unique(np.append(hashes, np.uint64(0)), return_inverse=True)
                sizes = np.bincount(rows, minlength=n)
                chosen = batch.column("is_target").slice(first, n).to_numpy(zero_copy_only=False).astype(bool)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([number]), _row(batch.column("doc_id").slice(first, n), pa.int64()),
                        _row(np.flatnonzero(chosen), pa.int32()), _row(sizes, pa.int32()),
                        pa.array([len(rows)]), pa.array([len(vocabulary)]),
                        *(pa.array([_packed(x)], pa.binary()) for x in (np.diff(vocabulary, prepend=np.uint64(0)), words[:-1])),
                    ],
                    ["slice", "doc_ids", "targets", "sizes", "n_words", "n_vocabulary", "vocabulary", "words"],
                )
                number += 1

    return docs.mapInArrow(read, SLICES)


def _hashes(steps: bytes, n: int) -> np.ndarray:
    """Sorted hashes from the packed steps between them."""
    return np.cumsum(_unpacked(steps, n).view(np.uint64))


def _vocabulary(slices: DataFrame) -> DataFrame:
    """(word): the word hashes of each slice."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for steps, n in zip(batch.column("vocabulary"), batch.column("n_vocabulary")):
                yield pa.RecordBatch.from_arrays([pa.array(_hashes(steps.as_py(), n.as_py())[1:].view(np.int64))], ["word"])

    return slices.select("vocabulary", "n_vocabulary").mapInArrow(read, "word long")


def _with_targets(slices: DataFrame, ids: DataFrame) -> DataFrame:
    """The slices with the places of the documents that `ids` names, one for each time it does."""
    places = slices.select("slice", F.posexplode("doc_ids").alias("place", "doc_id"))
    named = places.join(ids.select(F.col("doc_id").cast("long")), "doc_id")
    targets = stored(named.groupBy("slice").agg(F.collect_list("place").alias("targets")), "target-places")
    found = slices.drop("targets").join(targets, "slice", "left")
    return found.withColumn("targets", F.coalesce("targets", F.array().cast("array<int>")))


def _words_at(places: Column) -> Column:
    """Words of the documents at these places of a slice."""
    return F.aggregate(places, F.lit(0).cast("long"), lambda n, place: n + F.get("sizes", place))


class _NGrams:
    """The distinct n-grams of a slice: words and pairs."""

    def __init__(self, row: pa.Table, parts: int):
        sizes = _flat(row.column("sizes")).astype(np.int64)
        vocabulary = _hashes(row.column("vocabulary")[0].as_py(), row.column("n_vocabulary")[0].as_py())
        words, n = _unpacked(row.column("words")[0].as_py(), int(sizes.sum())), len(vocabulary)
        # A document that is named several times as a target counts as often.
        named = np.bincount(_flat(row.column("targets")).astype(np.int64), minlength=len(sizes))
        self.docs = np.repeat(np.arange(len(sizes)), np.maximum(named, 1))
        self.sizes = sizes[self.docs]
        if len(self.docs) > len(sizes):
            words = gather(words, (np.cumsum(sizes) - sizes)[self.docs], self.sizes)
        self.rows = np.repeat(np.arange(len(self.sizes)), self.sizes)
        self.in_target = (named > 0)[self.docs][self.rows]
        before = np.zeros(len(words), np.int64)
        before[1:] = np.where(self.rows[1:] == self.rows[:-1], words[:-1], 0)
        pairs, pair = np.unique(before * n + words, return_inverse=True)
        firsts = mix(vocabulary[pairs // n] ^ _FIRST)
        keys = np.concatenate([vocabulary, mix(firsts ^ vocabulary[pairs % n])])
        # For each word of the slice the places of the word, its context and the pair.
        self.places = tuple(p.astype(np.int32) for p in (words, before, pair + n))
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        # Each part of the table has a range of keys.
        part = ((self.keys >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
        self.parts, self.starts = np.unique(part.astype(np.int64), return_index=True)

    def counts(self) -> list[np.ndarray]:
        """`COUNTS` of each n-gram in the slice, in the order of the keys."""
        words, contexts, pairs = self.places
        models, n = (self.in_target, slice(None)), len(self.keys)
        found = [np.bincount(words[m], minlength=n) + np.bincount(pairs[m], minlength=n) for m in models]
        return [c[self.order] for c in (*found, *(np.bincount(contexts[m], minlength=n) for m in models))]


def _requests(slices: DataFrame, parts: int) -> DataFrame:
    """(part, slice, n, keys, *COUNTS): the n-grams of each slice and their counts in it."""

    def request(row: pa.Table) -> pa.RecordBatch:
        ngrams = _NGrams(row, parts)
        ends = np.append(ngrams.starts[1:], len(ngrams.keys))
        steps = np.diff(ngrams.keys, prepend=np.uint64(0))
        steps[ngrams.starts] = ngrams.keys[ngrams.starts]
        columns = steps.view(np.int64), *ngrams.counts()
        return pa.RecordBatch.from_arrays(
            [
                pa.array(ngrams.parts), pa.array(np.full(len(ends), row.column("slice")[0].as_py())), pa.array(ends - ngrams.starts),
                *(pa.array([_packed(c[a:b]) for a, b in zip(ngrams.starts, ends)], pa.binary()) for c in columns),
            ],
            ["part", "slice", "n", "keys", *COUNTS],
        )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                # The n-grams of one slice are gone before those of the next are built.
                yield request(pa.Table.from_batches([batch.slice(i, 1)]))

    return slices.mapInArrow(count, f"part long, slice long, n long, keys binary, {' binary, '.join(COUNTS)} binary")


def _summed(requests: pa.Table) -> pa.Table:
    """One part of the table: in place of each slice's counts, those of all slices."""
    sizes = requests.column("n").to_numpy()
    ends = np.cumsum(sizes)
    keys = np.concatenate([_hashes(p.as_py(), n) for p, n in zip(requests.column("keys"), sizes.tolist())])
    _, which = np.unique(keys, return_inverse=True)
    sums = []
    for name in COUNTS:
        # Sums are whole numbers, which float64 holds exactly up to 2**53.
        total = np.bincount(which, _all_unpacked(requests, name)).astype(np.int64)[which]
        sums.append(pa.array([_packed(total[b - n : b]) for n, b in zip(sizes, ends)], pa.binary()))
    return pa.table([*(requests.column(c) for c in ("part", "slice", "n")), *sums], ["part", "slice", "n", *COUNTS])


def _count_in_row(rows: np.ndarray, places: np.ndarray) -> np.ndarray:
    """How often the row of each word has its n-gram."""
    _, which, counts = np.unique(rows << 32 | places, return_inverse=True, return_counts=True)
    return counts.astype(np.int32)[which]


def cross_entropy_difference(
    docs: DataFrame, is_target: Column | DataFrame, slice_bytes: int = SLICE_BYTES, part_ngrams: int = PART_NGRAMS
) -> DataFrame:
    """(doc_id, n_words, score) for every document.

    `is_target` marks the target model's text: a condition on `docs`, or a table whose `doc_id`
    names the documents. As in a left join, a document named several times has as many rows.
    """
    ids = is_target if isinstance(is_target, DataFrame) else None
    chosen = F.lit(False) if ids is not None else F.coalesce(is_target, F.lit(False))
    narrow = docs.select(F.col("doc_id").cast("long"), "text", chosen.alias("is_target"))
    slices = stored(_word_slices(narrow, slice_bytes), "word-slices")
    n_words = _vocabulary(slices).distinct().count()
    if ids is not None:
        slices = _with_targets(slices, ids)
    in_target, once = _words_at(F.col("targets")), _words_at(F.array_distinct("targets"))
    sums = slices.agg(
        F.sum(in_target).alias("target"), F.sum(F.col("n_words") + in_target - once).alias("background"),
        F.sum(F.col("n_words") + F.col("n_vocabulary")).alias("ngrams"),
    ).first()
    totals = sums["target"] or 0, sums["background"] or 0
    parts = 1 + (sums["ngrams"] or 0) // part_ngrams

    def score(slice_row: pa.Table, counts: pa.Table) -> pa.Table:
        ngrams = _NGrams(slice_row, parts)
        counts, rows, sizes = counts.sort_by("part"), ngrams.rows, ngrams.sizes
        own = [_count_in_row(rows, p) for p in ngrams.places]

        def others(column: str, i: int, member: np.ndarray | bool) -> np.ndarray:
            """For each word, how often other documents have its n-gram."""
            found = np.zeros(len(ngrams.keys), np.int64)
            found[ngrams.order] = _all_unpacked(counts, column)
            return found[ngrams.places[i]] - own[i] * member

        def loss(model: str, total: int, member: np.ndarray | bool) -> np.ndarray:
            single = (others(model, 0, member) + 1.0) / (total - sizes[rows] * member + n_words)
            # The pair estimate backs off to the single word as far as its context is rare.
            pair = (others(model, 2, member) + single) / (others(f"{model}_contexts", 1, member) + 1.0)
            return -np.log(PAIR_WEIGHT * pair + (1 - PAIR_WEIGHT) * single)

        gain = loss("background", totals[1], True) - loss("target", totals[0], ngrams.in_target)
        means = np.bincount(rows, gain, minlength=len(sizes)) / np.maximum(sizes, 1)
        ids = pa.concat_arrays([c.flatten() for c in slice_row.column("doc_ids").chunks]).take(pa.array(ngrams.docs))
        return pa.table([ids, pa.array(sizes, pa.int64()), pa.array(means, mask=sizes == 0)], ["doc_id", "n_words", "score"])

    counted = _requests(slices, parts).groupBy("part").applyInArrow(
        _summed, f"part long, slice long, n long, {' binary, '.join(COUNTS)} binary"
    )
    return slices.groupBy("slice").cogroup(counted.groupBy("slice")).applyInArrow(score, "doc_id long, n_words long, score double")
