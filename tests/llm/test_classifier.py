"""The quality classifier on good and bad texts made up for the test."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from servicegrid.llm.classifier import fit_model, score_quality, shape_features, train_quality

SCHEMA = "doc_id bigint, text string, good string, mixed string, score double"


def prose(rnd, n):
    words = ["".join(rnd.choice(list("abcdefghilmnorstué"), rnd.integers(2, 9))) for _ in range(n)]
    return " ".join(w + ("." if i % 9 == 8 else "") for i, w in enumerate(words))


def made_texts(n):
    """Two thirds are prose; the others shout, repeat words or are full of symbols."""
    texts = []
    for i in range(n):
        rnd = np.random.default_rng(i)
        text = prose(rnd, int(rnd.integers(30, 300)))
        if i % 3 == 2:
            text = [text.upper().replace(" ", "!! "), text.replace(" ", "### "), " ".join(w + " " + w for w in text.split())][i // 3 % 3]
        texts.append((i, text, i % 3 != 2))
    return texts


def test_held_out_texts_are_told_apart(spark):
    rows = made_texts(900)
    docs = spark.createDataFrame([(i, t, "x", "y", None) for i, t, _ in rows], SCHEMA).repartition(4)
    trusted = spark.createDataFrame([(i,) for i, _, good in rows if good and i % 5], "doc_id bigint")
    model = train_quality(docs.where("doc_id % 5 > 0"), trusted, 2 / 3)
    scores = {r.doc_id: r.score for r in score_quality(docs, model).collect()}
    unseen = [(scores[i], good) for i, _, good in rows if i % 5 == 0]
    right = [(score >= 0.5) == good for score, good in unseen]
    assert len(scores) == 900 and np.mean(right) > 0.97
    assert all(0 <= s <= 1 for s in scores.values())


def test_odd_rows_get_scores(spark):
    rows = [(1, None), (1, ""), (None, " \n"), (2, "word"), (2, "word"), (3, "é" * 2_000_000)]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in rows], SCHEMA)
    model = train_quality(docs, docs.where("doc_id = 2").select("doc_id"), 0.8)
    got = score_quality(docs, model).collect()
    assert len(got) == 6 and all(0 <= r.score <= 1 for r in got)
    assert len({r.score for r in got if r.doc_id == 2}) == 1 and len({r.score for r in got if r.doc_id == 1}) == 1


def test_without_examples_every_score_is_the_prior(spark):
    docs = spark.createDataFrame([(1, "a b", None, None, None)], SCHEMA)
    none = docs.where(F.lit(False))
    assert [r.score for r in score_quality(docs, train_quality(docs, none.select("doc_id"), 0.7)).collect()] == [pytest.approx(0.7)]
    assert score_quality(none, train_quality(none, none.select("doc_id"), 0.7)).count() == 0


def test_pairs_of_byte_kinds_stay_inside_their_text():
    joined = np.frombuffer(b"ab cAB!", np.uint8)
    both = shape_features(joined, np.array([0, 4, 4, 7]))
    apart = [shape_features(joined[a:b], np.array([0, b - a]))[0] for a, b in ((0, 4), (4, 4), (4, 7))]
    assert np.allclose(both, apart)


def test_negative_risk_does_not_push_scores_to_the_extreme():
    # Every text is alike, so nothing can be learned: scores stay at the prior.
    same = np.ones((50, 4))
    assert fit_model(same, same, 0.6).scores(same[:1])[0] == pytest.approx(0.6, abs=0.05)
