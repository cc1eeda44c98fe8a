"""Near-duplicate join: documents whose word 5-gram sets have a Jaccard similarity of 0.8 or more.

Candidates come from MinHash banding. Each of `trees` bands groups the documents by the hash of a
prefix of minima. All prefixes have one length: the longest, up to `depth`, at which pairs at
the threshold meet in at least one band with the target probability. The documents of a
prefix are then compared exactly, on their whole 5-gram sets.

Equal texts form one class that is compared once. Large prefix groups are cut into
blocks, and a task compares one pair of blocks; what leaves it are link counts and the
links of a spanning forest, so output stays in proportion to the documents even if
thousands are alike. A pair met in several trees counts in the first one only.

Defined results: texts of fewer than five words are compared as one short n-gram; texts
without words (NULL, empty) have no n-gram and no link, and only equal ones share a class. Rows
recorded twice are copies. A class whose rows all lack an id has a NULL `class_id`.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servicegrid.llm.arrays import SpanHashes, lists, mix, stored, text_slices, unused, word_spans

SHINGLE_WORDS = 5
THRESHOLD = 0.8
TREES = 24
DEPTH = 8
TARGET_RECALL = 0.999
BLOCK = 256
NO_ID = (1 << 63) - 1  # stands for a NULL id, after all others


def prefix_length(threshold: float, trees: int, depth: int, recall: float) -> int:
    """Shorten prefixes from full depth until a pair at the threshold is found with the target recall."""
    length = depth
    while length > 1 and 1 - (1 - threshold**length) ** trees < recall:
        length -= 1
    return length


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct 5-gram hashes and their rows, in order of row and hash."""
    starts, ends, rows = word_spans(data, offsets)
    words = SpanHashes(SpanHashes(data).of(starts, ends))
    first = np.arange(len(rows))
    last_of_row = np.searchsorted(rows, rows, "right")
    stop = np.minimum(first + SHINGLE_WORDS, last_of_row)
    # A short tail counts only where the row has no whole n-gram.
    whole = (first + SHINGLE_WORDS <= last_of_row) | (first == np.searchsorted(rows, rows))
    hashes, rows = words.of(first[whole], stop[whole]), rows[whole]
    order = np.lexsort((hashes, rows))
    hashes, rows = hashes[order], rows[order]
    fresh = np.ones(len(rows), bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    return hashes[fresh], rows[fresh]


def _prefixes(trees: int, length: int, with_grams: bool):
    """Per document one hash for the matched prefix in each tree and, if asked for, its n-gram set."""
    seeds = mix(np.arange(1, trees * length + 1, dtype=np.uint64))

    def signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_slices(batch.column("text")):
                n = len(offsets) - 1
                hashes, rows = shingle_sets(data, offsets)
                some = np.unique(rows)
                begins = np.searchsorted(rows, some)
                low = (hashes >> np.uint64(32)).astype(np.uint32)
                keys = np.zeros((len(some), trees), np.uint64)
                for k, seed in enumerate(seeds if len(some) else []):
                    mixed = (low ^ np.uint32(seed & 0xFFFFFFFF)) * np.uint32(seed >> 32 | 1)
                    mixed ^= mixed >> np.uint32(15)
                    minima = np.minimum.reduceat(mixed * np.uint32(0x2C1B3C6D), begins)
                    keys[:, k // length] = mix(keys[:, k // length] + minima + np.uint64(1))
                if not with_grams:
                    hashes, rows = hashes[:0], rows[:0]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("text_id").slice(first, n),
                        lists(hashes.view(np.int64), rows, n, pa.int64()),
                        lists(keys.view(np.int64).ravel(), np.repeat(some, trees), n, pa.int64()),
                    ],
                    ["text_id", "grams", "prefixes"],
                )

    return signatures


def _compare(threshold: float):
    """Exact similarities within one block pair of one prefix group."""

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        tree, left, right = int(group["tree"].iloc[0]), group["left"].iloc[0], group["right"].iloc[0]
        group = group.sort_values("text_id", ignore_index=True)
        ids, blocks = group["text_id"].to_numpy(), group["block"].to_numpy()
        sizes = group["grams"].map(len).to_numpy()
        earlier = np.stack(group["prefixes"].to_numpy())[:, :tree]
        _, codes = np.unique(np.concatenate(group["grams"].to_numpy()), return_inverse=True)
        sets = np.split(codes, np.cumsum(sizes)[:-1])
        # An inverted index: the documents that hold each n-gram.
        owners = np.repeat(np.arange(len(ids)), sizes)[np.argsort(codes, kind="stable")]
        first = np.concatenate([[0], np.cumsum(np.bincount(codes))])
        links = np.zeros(len(ids), np.int64)
        parent = np.arange(len(ids))

        def root(i: int) -> int:
            while parent[i] != i:
                parent[i] = i = parent[parent[i]]
            return i

        for i in range(len(ids)):
            mine = sets[i]
            holders = np.concatenate([owners[first[c] : first[c + 1]] for c in mine.tolist()])
            common = np.bincount(holders[holders > i], minlength=len(ids))
            alike = common >= threshold * (sizes[i] + sizes - common) - 1e-9
            alike[: i + 1] = False
            if left != right:
                alike &= blocks != blocks[i]
            found = np.flatnonzero(alike)
            if tree:
                found = found[~(earlier[found] == earlier[i]).any(axis=1)]
            links[i] += len(found)
            links[found] += 1
            for j in found.tolist():
                parent[root(j)] = root(i)
        some = np.flatnonzero(links)
        return pd.DataFrame({"text_id": ids[some], "linked": ids[[root(i) for i in some]], "links": links[some]})

    return compare


def near_duplicates(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    trees: int = TREES,
    depth: int = DEPTH,
    recall: float = TARGET_RECALL,
    block: int = BLOCK,
) -> DataFrame:
    """(doc_id, class_id, copy_of, n_links, text_id, class_text) for every row.

    `copy_of` is the least id with an equal text, `n_links` the number of different texts that
    are at least `threshold` alike, and `class_id` the least id reached over such links.
    `text_id` is a number that only equal texts share, and `class_text` one that only rows of a
    class share, also where ids are NULL or stand for several texts.
    """
    length = prefix_length(threshold, trees, depth, recall)
    text = F.coalesce("text", F.lit("")).alias("text")
    texts = docs.select(F.col("doc_id").cast("long"), text).withColumn("text_id", F.xxhash64("text"))
    members = stored(texts.select("doc_id", "text_id"), "text-ids")

    # Prefixes of every text come first; n-gram sets travel only for texts that meet another.
    signed = texts.mapInArrow(_prefixes(trees, length, False), "text_id long, grams array<long>, prefixes array<long>")
    # Copies are dropped in the map tasks first, so a text copied very often stays a few rows.
    one_each = signed.where(F.size("prefixes") > 0).groupBy("text_id").agg(F.first("prefixes").alias("prefixes"))
    prefixes = stored(one_each, "prefixes")
    spots = prefixes.select("text_id", F.posexplode("prefixes").alias("tree", "prefix"))
    # Groups with the same members in several trees are compared once, in the first.
    groups = (
        spots.groupBy("tree", "prefix")
        .agg(F.count(F.lit(1)).alias("size"), F.bit_xor(F.xxhash64("text_id")).alias("same"), F.min("text_id").alias("least"))
        .where("size > 1")
        .groupBy("size", "same", "least")
        .agg(F.min_by(F.struct("tree", "prefix"), "tree").alias("at"))
        .select("at.tree", "at.prefix", F.ceil(F.col("size") / block).cast("int").alias("blocks"))
    )
    own = F.pmod(F.xxhash64("text_id", F.lit(1)), F.col("blocks")).cast("int")
    tiles = (
        spots.join(groups, ["tree", "prefix"]).withColumn("block", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "text_id", "tree", "prefix", "block",
            F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"),
        )
    )
    tiles = stored(tiles, "tiles")
    # One document stands for its copies; the texts are dealt by both ids, so copies do not meet.
    first = members.groupBy("text_id").agg(F.min(F.coalesce("doc_id", F.lit(NO_ID))).alias("key"))
    meeting = first.join(tiles.select("text_id").distinct(), "text_id", "left_semi")
    keyed = texts.withColumn("key", F.coalesce("doc_id", F.lit(NO_ID)))
    sets = stored(
        keyed.join(meeting.hint("merge"), ["text_id", "key"], "left_semi").dropDuplicates(["text_id", "key"])
        .mapInArrow(_prefixes(trees, length, True), "text_id long, grams array<long>, prefixes array<long>"),
        "gram-sets",
    )
    found = stored(
        tiles.join(sets, "text_id")
        .groupBy("tree", "prefix", "left", "right")
        .applyInPandas(_compare(threshold), "text_id long, linked long, links long"),
        "links",
    )
    links = found.groupBy("text_id").agg(F.sum("links").alias("n_links"))
    roots = connected(found.where("text_id != linked").select("text_id", "linked"))
    each = members.groupBy("text_id").agg(F.min("doc_id").alias("copy_of"))
    each = each.join(links, "text_id", "left").join(roots, "text_id", "left").withColumn("root", F.coalesce("root", "text_id"))
    classes = each.groupBy("root").agg(F.min("copy_of").alias("class_id"))
    return members.join(each.join(classes, "root"), "text_id").select(
        "doc_id", "class_id", "copy_of", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), "text_id",
        F.col("root").alias("class_text"),
    )


def connected(links: DataFrame) -> DataFrame:
    """(text_id, root): the least id of each connected component, for all ids in `links`.

    Alternates between linking the larger and the smaller neighbours of every id to its
    least neighbour, until nothing changes; the number of passes grows with the logarithm of
    the longest chain.
    """
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()
    before = None
    while True:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = stored(large.where("u != v").distinct(), "components")
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v")
        edges = stored(small.union(least.select("u", F.col("m").alias("v"))).distinct(), "components")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v") % (1 << 40))).first()
        if state == before:
            break
        before = state
    stars = edges.select(F.col("u").alias("text_id"), F.col("v").alias("root"))
    return stars.union(stars.select("root", "root").distinct())


def one_of_each(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """One document of every class: the one with the least id, if any row of the class has one."""
    key, text_id = unused(docs, "key", "text_id")
    best = F.min(F.struct(F.coalesce("doc_id", F.lit(NO_ID)).alias(key), F.col("text_id").alias(text_id))).alias("best")
    chosen = classes.groupBy("class_text").agg(best).select("best.*")
    keyed = docs.withColumn(key, F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)))
    keyed = keyed.withColumn(text_id, F.xxhash64(F.coalesce("text", F.lit(""))))
    kept = keyed.join(chosen.hint("merge"), [key, text_id], "left_semi")
    return kept.dropDuplicates([key, text_id]).select(docs.columns)
