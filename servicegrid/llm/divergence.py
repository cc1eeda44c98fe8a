"""How far the sources of each language are apart in the terms they use.

Terms are runs of letters and other characters outside ASCII, with A to Z in lower case.
A language keeps the terms that enough of its documents use. A source gives each kept term a
smoothed share of a thousand million, in whole numbers, and two sources are as far apart as
the sum of the differences of their shares.

The pairs are computed in a cube. A cell is a block of sources, a second block of sources
and a block of terms; it gets the two slices of the counts, replicated to every cell that
needs them, and sums the differences over its terms. The cells of a pair are then added
along the term axis. Cells have a bounded size however many sources and terms there are, and
a term that neither source uses is never sent: its difference is known from the totals.

Defined results: NULL text, language and source count as empty text; a source without terms
takes part; without kept terms all distances are 0. Each input row counts as one document,
rows with equal or NULL ids included; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from servicegrid.llm.arrays import SpanHashes, gather, mix, stored, strings, text_slices, word_spans

MIN_DOCUMENTS = 30
TOP_TERMS = 50
SCALE = 1_000_000_000
SMOOTHING = 5
SOURCE_BLOCK = 32
TERM_BLOCK = 8192
SLICE = 4 << 20

COUNTS = "lang string, source string, term string, n long, docs long"
DISTANCES = "lang string, one string, other string, partial long, unused long"

_BETWEEN_TERMS = np.zeros(256, bool)
_BETWEEN_TERMS[[*range(0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def _slice_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Uses of each term, and documents with it, by source within a slice of texts."""
    for batch in batches:
        langs, sources = batch.column("lang"), batch.column("source")
        codes = [np.asarray(c.dictionary_encode().indices).astype(np.uint64) for c in (langs, sources)]
        groups = mix(codes[0] * np.uint64(1 << 32) + codes[1] + np.uint64(1))
        for first, data, offsets in text_slices(batch.column("text"), SLICE):
            data = _LOWER[data]
            starts, ends, rows = word_spans(data, offsets, _BETWEEN_TERMS)
            if not len(starts):
                continue
            keys = mix(SpanHashes(data).of(starts, ends) ^ groups[first + rows])
            order = np.argsort(keys, kind="stable")  # the words of a document stay together
            new_key = np.diff(keys[order], prepend=~keys[order[:1]]) != 0
            new_doc = new_key | (np.diff(rows[order], prepend=-1) != 0)
            begins = np.flatnonzero(new_key)
            some = order[begins]
            lengths = (ends - starts)[some]
            where = pa.array(first + rows[some])
            yield pa.RecordBatch.from_arrays(
                [
                    langs.take(where), sources.take(where), strings(gather(data, starts[some], lengths), np.cumsum(lengths)),
                    pa.array(np.diff(begins, append=len(order))), pa.array(np.add.reduceat(new_doc.astype(np.int64), begins)),
                ],
                ["lang", "source", "term", "n", "docs"],
            )


def term_counts(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """(lang, source, term, n, lang_n): uses of each kept term by source and in the whole language."""
    blank = F.lit("")
    named = docs.select(*[F.coalesce(F.col(c).cast("string"), blank).alias(c) for c in ("lang", "source", "text")])
    counts = named.mapInArrow(_slice_counts, COUNTS).groupBy("lang", "source", "term")
    counts = counts.agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    everywhere = Window.partitionBy("lang", "term")
    counts = counts.withColumn("lang_n", F.sum("n").over(everywhere)).withColumn("docs", F.sum("docs").over(everywhere))
    return counts.where(F.col("docs") >= min_documents).drop("docs")


def share(n: Column, total: Column, terms: Column) -> Column:
    """1 + floor(SCALE * (n + SMOOTHING) / (total + SMOOTHING * terms)), exact at any size; 0 without terms."""
    scaled = F.lit(SCALE).cast("decimal(10,0)") * (n + SMOOTHING).cast("decimal(20,0)")
    whole = F.call_function("div", scaled, (total + SMOOTHING * terms).cast("decimal(20,0)"))
    return F.when(terms > 0, whole + 1).otherwise(F.lit(0)).cast("long")


def _source_totals(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """Every (lang, source) with its total, the language's number of terms and total, and its blocks."""
    every = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")]).distinct()
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    langs = kept.groupBy("lang", "term").agg(F.first("lang_n").alias("n")).groupBy("lang")
    langs = langs.agg(F.count(F.lit(1)).alias("terms"), F.sum("n").alias("lang_total"))
    sizes = every.groupBy("lang").agg(F.count(F.lit(1)).alias("sources"))
    found = every.join(totals, ["lang", "source"], "left").join(langs, "lang", "left").join(sizes, "lang").fillna(0)
    return found.select(
        "lang", "source", "total", "terms", "lang_total",
        share(F.lit(0), F.col("total"), F.col("terms")).alias("floor"),
        F.ceil(F.col("sources") / SOURCE_BLOCK).cast("int").alias("source_blocks"),
        F.greatest(F.ceil(F.col("terms") / TERM_BLOCK), F.lit(1)).cast("int").alias("term_blocks"),
    )


def _cell_distances(key: tuple, cell: pa.Table) -> pa.Table:
    """Summed differences of all pairs of sources of a cell, less those of terms that neither uses."""
    lang, low, high, _ = (k.as_py() for k in key)
    is_floor = np.asarray(cell.column("term").is_null())
    values = np.asarray(cell.column("value"))
    names = cell.column("source").combine_chunks().dictionary_encode()
    source = np.asarray(names.indices)
    terms = cell.column("term").combine_chunks().dictionary_encode()
    floors, blocks = np.zeros(len(names.dictionary), np.int64), np.zeros(len(names.dictionary), np.int64)
    floors[source[is_floor]] = values[is_floor]
    blocks[source] = np.asarray(cell.column("block"))
    width = len(terms.dictionary)
    shares = np.repeat(floors[:, None], width, axis=1)
    shares[source[~is_floor], np.asarray(terms.indices.filter(pa.array(~is_floor)))] = values[~is_floor]
    n_terms = cell.column("terms")[0].as_py()

    texts = names.dictionary.to_pylist()
    order = sorted(range(len(texts)), key=texts.__getitem__)
    found = []
    for place, one in enumerate(order):
        if blocks[one] != low:
            continue
        others = np.array([o for o in (order[place + 1 :] if low == high else order) if blocks[o] == high], np.int64)
        if len(others):
            floor_gaps = np.abs(floors[others] - floors[one])
            partial = np.abs(shares[others] - shares[one]).sum(axis=1) - width * floor_gaps
            found += [(texts[one], texts[o], int(p), int(u)) for o, p, u in zip(others, partial, n_terms * floor_gaps)]
    columns = list(zip(*found)) or [()] * 4
    kinds = [pa.string(), pa.string(), pa.int64(), pa.int64()]
    arrays = [pa.array([lang] * len(found), pa.string()), *[pa.array(c, k) for c, k in zip(columns, kinds)]]
    return pa.Table.from_arrays(arrays, ["lang", "one", "other", "partial", "unused"])


def _distances(shares: DataFrame, sources: DataFrame) -> DataFrame:
    """(lang, one, other, value) for every unordered pair of sources of a language."""
    block = F.pmod(F.xxhash64("source"), F.col("source_blocks")).cast("int")
    columns = ["lang", "source", "term", "value", "terms", "source_blocks", "term_block"]
    used = shares.withColumn("term_block", F.pmod(F.xxhash64("term"), F.col("term_blocks")).cast("int"))
    # Every cell also gets the share that a source gives to terms it does not use.
    floors = sources.withColumn("term", F.lit(None).cast("string")).withColumn("value", F.col("floor"))
    floors = floors.withColumn("term_block", F.explode(F.sequence(F.lit(0), F.col("term_blocks") - 1)))
    slices = used.select(columns).union(floors.select(columns)).withColumn("block", block)
    cells = slices.withColumn("against", F.explode(F.sequence(F.lit(0), F.col("source_blocks") - 1)))
    cells = cells.withColumn("low", F.least("block", "against")).withColumn("high", F.greatest("block", "against"))
    parts = (
        cells.select("lang", "low", "high", "term_block", "source", "block", "term", "value", "terms")
        .groupBy("lang", "low", "high", "term_block").applyInArrow(_cell_distances, DISTANCES)
    )
    # Differences of unused terms are the same in every cell of a pair.
    return parts.groupBy("lang", "one", "other").agg((F.sum("partial") + F.max("unused")).alias("value"))


def source_divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """(lang, source, part, item, value, rank) for every language and source.

    Part `pair` ranks all other sources of the language, the most distant first. Part `term`
    ranks the `top_terms` terms that the source uses most above their share in the language.
    """
    kept = stored(term_counts(docs, min_documents), "kept-terms")
    sources = stored(_source_totals(docs, kept), "source-totals")
    shares = kept.join(sources, ["lang", "source"]).withColumn("value", share(F.col("n"), F.col("total"), F.col("terms")))

    pairs = _distances(shares, sources)
    both = F.explode(F.array(F.struct(F.col("one").alias("source"), F.col("other").alias("item")),
                             F.struct(F.col("other").alias("source"), F.col("one").alias("item"))))
    pairs = pairs.select("lang", both.alias("pair"), "value").select("lang", "pair.source", F.lit("pair").alias("part"), "pair.item", "value")
    above = F.col("value") - share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))
    terms = shares.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), above.alias("value")).where("value > 0")

    order = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    terms = terms.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms)
    return pairs.withColumn("rank", F.row_number().over(order)).union(terms)
