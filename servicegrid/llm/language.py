"""Language identification by compression.

Every language has a zstandard dictionary of raw sample text. A text is encoded
with each dictionary, and the language whose dictionary gives the fewest bytes
wins; a narrow margin over the second is a rejection.

The dictionaries are fitted on a bounded sample: `documents_per_language` documents
chosen by a hash of the id, and an excerpt of `excerpt_chars` characters of each, from a
place that the hash picks, so every part of a text can be learned from. Prediction
reads whole texts, in pieces short enough for the dictionary to matter in each.

Defined results: every row is judged by itself, rows with NULL or repeated ids included; text
that is NULL or has no letter is `und` with score 0 and not accepted; with no learned language at all every text is `und`; equal sizes go to the
alphabetically first language.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

DOCUMENTS_PER_LANGUAGE = 160
EXCERPT_CHARS = 1000
PIECE_BYTES = 4096
MIN_MARGIN = 0.01
LEVEL = 3
UNDETERMINED = "und"
FOUND = StructType([StructField("lang_pred", StringType()), StructField("score", DoubleType()), StructField("accepted", BooleanType())])
_NOT_LETTERS = re.compile(r"[\W\d_]+")


def letters_only(text: str | None) -> bytes:
    """Lower-case words, each after one space; empty if the text has no letter."""
    words = _NOT_LETTERS.sub(" ", (text or "").lower()).strip()
    if not any(c.isalpha() for c in words):
        return b""
    return f" {words} ".encode("utf-8", "replace")


def fit_dictionaries(
    labelled: DataFrame,
    documents_per_language: int = DOCUMENTS_PER_LANGUAGE,
    excerpt_chars: int = EXCERPT_CHARS,
) -> dict[str, bytes]:
    """Raw-content dictionaries by language from a bounded sample of (doc_id, text, lang)."""
    known = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (
        known.select("doc_id", "lang").withColumn("_n", F.row_number().over(order))
        .where(F.col("_n") <= documents_per_language)
        .select("doc_id")
    )
    places = F.greatest(F.char_length("text") - excerpt_chars, F.lit(0)) + 1
    start = (1 + F.pmod(F.xxhash64("doc_id"), places)).cast("int")
    # The chosen ids are at most `documents_per_language` per language.
    rows = (
        known.join(F.broadcast(chosen), "doc_id", "left_semi")
        .select("doc_id", "lang", F.substring("text", start, F.lit(excerpt_chars)).alias("text"))
        .collect()
    )
    samples: dict[str, list[bytes]] = {}
    for row in sorted(rows, key=lambda r: (r.lang, r.doc_id)):
        samples.setdefault(row.lang, []).append(letters_only(row.text))
    return {lang: content for lang, parts in samples.items() if len(content := b"".join(parts)) >= 8}


def _classifier(dictionaries: dict[str, bytes]) -> Callable[[bytes], tuple[str, float]]:
    encoders = []
    for lang, content in sorted(dictionaries.items()):
        shared = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        shared.precompute_compress(level=LEVEL)
        encoders.append((lang, zstandard.ZstdCompressor(level=LEVEL, dict_data=shared).compress))

    def classify(text: bytes) -> tuple[str, float]:
        if not text or not encoders:
            return UNDETERMINED, 0.0
        pieces = [text[i : i + PIECE_BYTES] for i in range(0, len(text), PIECE_BYTES)]
        sizes = sorted((sum(len(encode(p)) for p in pieces), lang) for lang, encode in encoders)
        best, lang = sizes[0]
        return lang, 1.0 - best / sizes[1][0] if len(sizes) > 1 else 1.0

    return classify


def with_language(docs: DataFrame, dictionaries: dict[str, bytes], min_margin: float = MIN_MARGIN, name: str = "found") -> DataFrame:
    """`docs` with a struct column `name` of (lang_pred, score, accepted); `score` is the margin, 0 to 1.

    The rows pass through as they are, so ids may be NULL or repeated.
    """
    # One dictionary per language, each of bounded size.
    shared = docs.sparkSession.sparkContext.broadcast(dictionaries)
    rows = docs.drop(name)
    schema = StructType([*rows.schema.fields, StructField(name, FOUND)])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classify = _classifier(shared.value)
        for batch in batches:
            found = [classify(letters_only(text.as_py())) for text in batch.column("text")]
            langs, scores = [lang for lang, _ in found], [score for _, score in found]
            accepted = [lang != UNDETERMINED and score >= min_margin for lang, score in found]
            columns = [pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(accepted, pa.bool_())]
            result = pa.StructArray.from_arrays(columns, FOUND.fieldNames())
            yield pa.RecordBatch.from_arrays([*batch.columns, result], [*batch.schema.names, name])

    return rows.mapInArrow(predict, schema)


def identify_language(docs: DataFrame, dictionaries: dict[str, bytes], min_margin: float = MIN_MARGIN) -> DataFrame:
    """(doc_id, lang_pred, score, accepted) for each document."""
    narrow = docs.select(F.col("doc_id").cast("long"), "text")
    return with_language(narrow, dictionaries, min_margin).select("doc_id", "found.*")


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed quarter of all ids, kept out of fitting to measure accuracy."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2
