"""Quality classifier learned from trusted good texts and unlabelled ones.

Only good examples are trusted; the unlabelled texts are a mixture of good and bad ones.
Training minimises the non-negative unbiased risk of that setting: with `prior` the share
of good texts in the mixture, the loss of calling the mixture bad, less `prior` times the
loss of calling the trusted texts bad, estimates the loss on the bad texts alone. It cannot
truly be negative, so where the estimate falls below zero the step goes back up.

The model is logistic, over the shape of a text and not its words: how often bytes of one
kind follow bytes of another (letters, digits, spaces, punctuation, symbols), how many
words repeat the one before, and their length. It therefore holds for any language.

Fitting uses bounded samples, chosen by a hash of the id: at most `SAMPLE` trusted texts
and as many unlabelled ones, read whole. Only their feature vectors reach the driver.
Scoring covers every text, whole.

Defined results: NULL and empty texts get the score of a text without words. Rows with equal
or NULL ids are scored one by one. Without trusted or unlabelled texts every score is the prior.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from servicegrid.llm.arrays import SpanHashes, text_slices, word_spans

SAMPLE = 10_000
STEPS = 400
RATE = 0.05
DECAY = 1e-4

KINDS = 9  # every other byte below 128 is of kind 0
_KIND = np.zeros(256, np.int64)
for _number, _members in enumerate(
    [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\n", b".,;:'\"-?()", b"!", range(128, 256)], 1
):
    _KIND[list(_members)] = _number
FEATURES = KINDS * KINDS + 3


def shape_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of `FEATURES` numbers for each text, on a logarithmic scale."""
    n, cells = len(offsets) - 1, KINDS * KINDS
    lengths = np.diff(offsets)
    rows = np.repeat(np.arange(n), lengths)
    kinds = _KIND[data]
    inside = rows[1:] == rows[:-1]
    pairs = (rows[1:] * cells + kinds[:-1] * KINDS + kinds[1:])[inside]
    shares = np.bincount(pairs, minlength=n * cells).reshape(n, cells) / np.maximum(lengths - 1, 1)[:, None]

    starts, ends, word_rows = word_spans(data, offsets)
    words = SpanHashes(data).of(starts, ends)
    again = word_rows[1:][(words[1:] == words[:-1]) & (word_rows[1:] == word_rows[:-1])]
    n_words = np.bincount(word_rows, minlength=n)
    repeats = np.bincount(again, minlength=n) / np.maximum(n_words, 1)
    word_length = np.bincount(word_rows, ends - starts, minlength=n) / np.maximum(n_words, 1)
    return np.column_stack([np.log1p(1000 * shares), np.log1p(1000 * repeats), np.log1p(word_length), np.log1p(n_words)])


@dataclass(frozen=True)
class QualityModel:
    prior: float
    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        margin = ((features - self.centre) / self.scale) @ self.weights + self.bias
        return 1 / (1 + np.exp(-np.clip(margin, -40, 40)))


def fit_model(trusted: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = STEPS) -> QualityModel:
    """Minimise the non-negative risk over two feature matrices with Adam steps on all rows."""
    width = trusted.shape[1]
    level = float(np.log(prior / (1 - prior)))
    if not len(trusted) or not len(unlabelled):
        return QualityModel(prior, np.zeros(width), np.ones(width), np.zeros(width), level)
    centre, scale = unlabelled.mean(axis=0), unlabelled.std(axis=0)
    scale = np.where(scale > 1e-6, scale, np.inf)  # a constant feature tells nothing
    good, mixed = ((x - centre) / scale for x in (trusted, unlabelled))
    # The last weight is the bias.
    good, mixed = (np.column_stack([x, np.ones(len(x))]) for x in (good, mixed))
    weights = np.append(np.zeros(width), level)
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        p_good, p_mixed = (1 / (1 + np.exp(-np.clip(x @ weights, -40, 40))) for x in (good, mixed))
        # Logistic losses: -log(1 - p) for calling a text bad, -log(p) for calling it good.
        bad_risk = -np.log1p(-np.minimum(p_mixed, 1 - 1e-12)).mean() + prior * np.log1p(-np.minimum(p_good, 1 - 1e-12)).mean()
        bad_slope = mixed.T @ p_mixed / len(mixed) - prior * (good.T @ p_good) / len(good)
        good_slope = -prior * (good.T @ (1 - p_good)) / len(good)
        slope = good_slope + bad_slope if bad_risk >= 0 else -bad_slope
        slope[:-1] += DECAY * weights[:-1]
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        weights = weights - RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return QualityModel(prior, centre, scale, weights[:-1], float(weights[-1]))


def _sampled(rows: DataFrame, size: int) -> DataFrame:
    """About `size` ids, and never more, by a hash that does not depend on the table's order."""
    share = min(1.0, 0.95 * size / max(rows.count(), 1))
    return rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30))).limit(size)


def train_quality(docs: DataFrame, trusted: DataFrame, prior: float, sample: int = SAMPLE, steps: int = STEPS) -> QualityModel:
    """A model from `docs` (doc_id, text) and `trusted`, the doc_id of texts known to be good.

    `prior` is the estimated share of good texts in `docs`.
    """
    # Both id lists hold at most `sample` rows.
    good = _sampled(trusted.select("doc_id").distinct(), sample).withColumn("good", F.lit(True))
    mixed = _sampled(docs.select("doc_id"), sample).distinct().withColumn("mixed", F.lit(True))
    joined = docs.select("doc_id", "text").join(F.broadcast(good), "doc_id", "left").join(F.broadcast(mixed), "doc_id", "left")
    chosen = joined.where("good or mixed").fillna(False)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_slices(batch.column("text")):
                n = len(offsets) - 1
                flags = [batch.column(name).slice(first, n) for name in ("good", "mixed")]
                values = shape_features(data, offsets)
                cells = pa.FixedSizeListArray.from_arrays(pa.array(values.ravel()), FEATURES).cast(pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([*flags, cells], ["good", "mixed", "features"])

    rows = chosen.mapInArrow(features, "good boolean, mixed boolean, features array<double>").limit(2 * sample).toArrow()
    values = np.array(rows.column("features").to_pylist(), float).reshape(-1, FEATURES)
    picked = [rows.column(name).to_numpy(zero_copy_only=False).astype(bool) for name in ("good", "mixed")]
    return fit_model(*(values[rows_of] for rows_of in picked), prior, steps)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, score) of every text: the estimated chance that it is a good one."""
    schema = StructType([docs.schema["doc_id"], StructField("score", DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_slices(batch.column("text")):
                ids = batch.column("doc_id").slice(first, len(offsets) - 1)
                yield pa.RecordBatch.from_arrays([ids, pa.array(model.scores(shape_features(data, offsets)))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, schema)
