"""Runnable jobs over the text tables: each takes the session and the folder of input tables.

Every job covers its whole table and returns one row per document, page or piece, with
checksums in place of long texts so that results are easy to store and compare.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from servicegrid.llm import (
    bpe, classifier, divergence, fingerprints, html, language, language_model, packing, quality, repeats, sharding, similarity,
)
from servicegrid.sources.landing import table_path

SHARDS = 8
SEQUENCE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
GOOD_SCORE = 0.3


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in `folder`, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def predicted_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones.

    `held_out` marks the documents that were kept out of fitting; they measure accuracy.
    """
    docs = _table(spark, root, "documents")
    dictionaries = language.fit_dictionaries(docs.where(~language.held_out()))
    found = language.identify_language(docs, dictionaries)
    return found.select("doc_id", language.held_out().alias("held_out"), "lang_pred", "score", "accepted")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics and quality verdict of every document."""
    return quality.line_quality(_table(spark, root, "documents"))


def document_shards(spark: SparkSession, root: str, shards: int = SHARDS) -> DataFrame:
    """A shard and a slot in it for every document; shards hold nearly equal bytes."""
    placed = sharding.shard_documents(_table(spark, root, "documents"), shards)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    return html.extract_main_text(_table(spark, root, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def version_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, and how alike they are.

    The edit replaces the last third of a text by the begin of the next document's.
    """
    pairs = fingerprints.with_next(_table(spark, root, "documents"))
    chars = F.char_length("text")
    tail = F.floor(chars / 3).cast("int")
    edited = F.concat(F.left("text", chars - tail), F.left("next_text", tail))
    compared = fingerprints.compare_versions(
        pairs.withColumn("edited", edited), "text", {"edited": "edited", "next": "next_text"}
    )
    return compared.select(
        "doc_id", chars.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        "fingerprint", "edited_fingerprint", "near_edited", "near_next",
    )


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Place of every piece of every document in training sequences of 1024 tokens."""
    pieces = packing.token_pieces(_table(spark, root, "documents"), tokenizer_path(SEQUENCE_TOKENIZER))
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """Class and number of near-duplicate links of every document."""
    return similarity.near_duplicates(_table(spark, root, "documents")).drop("text_id", "class_text")


def selection_scores(spark: SparkSession, root: str) -> DataFrame:
    """How much more every document reads like labelled good text than like the whole corpus."""
    good = _table(spark, root, "labels").where("quality = 1 and toxic = 0")
    return language_model.cross_entropy_difference(_table(spark, root, "documents"), good)


def without_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document once passages that occur twice are removed."""
    cut = repeats.remove_repeats(_table(spark, root, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["first"])
    return cut.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document and the text they decode to."""
    path = tokenizer_path(WORD_TOKENIZER)
    decoded = bpe.decode_tokens(bpe.encode_text(_table(spark, root, "documents"), path), path)
    return decoded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", " "), 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labelled ones.

    Documents labelled good are the trusted ones, and the share of good labels estimates the
    share of good documents. `held_out` marks those whose labels measure the result.
    """
    docs = _table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    known = _table(spark, root, "labels").where(~held_out & F.col("quality").isNotNull())
    good, rated = known.agg(F.count_if(F.col("quality") == 1), F.count(F.lit(1))).first()
    prior = (good + 1) / (rated + 2)
    model = classifier.train_quality(docs.where(~held_out), known.where("quality = 1"), prior)
    scored = classifier.score_quality(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def source_distances(spark: SparkSession, root: str) -> DataFrame:
    """How far the sources of each language are apart, and the terms that each of them overuses."""
    return divergence.source_divergence(_table(spark, root, "documents"))
