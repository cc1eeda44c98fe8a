"""From raw documents to packed training sequences.

Each stage takes the documents its predecessor kept and returns those that go on, with the
same columns; the last one returns packed pieces of tokens. Between stages the
documents are stored as Parquet in the cluster's shared folder.

A table without rows passes through every stage. NULL texts fail the quality rules. Ids may be
NULL or repeated: no stage loses or multiplies such rows; equal texts become one document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from servicegrid.llm import language, packing, quality, repeats, similarity
from servicegrid.llm.arrays import stored, unused
from servicegrid.llm.jobs import SEQUENCE_TOKENIZER, tokenizer_path


def _counted(docs: DataFrame) -> DataFrame:
    """`n_chars` follows the text where a stage has changed it."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, and boilerplate lines of the others."""
    return _counted(quality.without_common_lines(docs, quality.line_quality(docs)))


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told, and set `lang` where it was missing."""
    (found,) = unused(docs, "found")
    known = language.with_language(docs, language.fit_dictionaries(docs), name=found).where(f"{found}.accepted")
    return known.withColumn("lang", F.coalesce("lang", f"{found}.lang_pred")).select(docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return similarity.one_of_each(docs, similarity.near_duplicates(docs))


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that occur more than once."""
    return _counted(repeats.without_repeats(docs))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces with their place in sequences of fixed length."""
    return packing.pack(packing.token_pieces(docs, tokenizer_path(SEQUENCE_TOKENIZER)))


STAGES = [
    ("quality rules", quality_rules),
    ("language id", language_id),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("packed sequences", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under `sf_dir`."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
