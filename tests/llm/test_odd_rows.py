"""Every operator on one table of odd rows, made up for the test, and the whole pipeline over it."""

import os

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES
from servicegrid.llm import bpe, classifier, divergence, fingerprints, language, language_model, packing, periodic, quality, repeats, sharding, similarity
from tests.llm.test_text_operators import prose

# The extra columns have names that operators use for columns of their own.
SCHEMA = """doc_id bigint, text string, lang string, source string, n_chars bigint, _removed string, _text string, row_key string,
    text_id string, n_links int, key string, found string, root string, _key string"""
TEXTS = [
    (None, prose(1, 90)), (None, prose(2, 90)), (3, prose(3, 90)), (3, prose(3, 90)), (3, prose(4, 90)), (5, None), (None, None), (6, ""),
    (7, prose(5, 90) + " " * 1_000_000 + "end"), (8, prose(6, 40_000)), (9, prose(3, 90)), (10, prose(7, 90) + "\nShared notice of the site"),
]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, t, None if k % 3 else "en", None if k % 2 else "s", None, *["x"] * 4, 1, *["x"] * 4) for k, (i, t) in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_every_operator_keeps_every_row(spark, odd):
    folder = os.environ["TOKENIZER_DIR"]
    known = odd.where("lang is not null")
    results = {
        "language": language.identify_language(odd, language.fit_dictionaries(known)),
        "quality": quality.line_quality(odd),
        "sharding": sharding.shard_documents(odd, 4),
        "fingerprints": fingerprints.with_next(odd),
        "similarity": similarity.near_duplicates(odd),
        "scores": language_model.cross_entropy_difference(odd, F.col("lang").isNotNull()),
        "repeats": repeats.remove_repeats(odd),
        "tokens": bpe.encode_text(odd, os.path.join(folder, "word_bpe_49k.json")),
        "classifier": classifier.score_quality(odd, classifier.train_quality(odd, known.select("doc_id"), 0.5)),
        "runs": periodic.collapse_runs(odd),
    }
    counts = {name: df.count() for name, df in results.items()}
    assert counts == {name: len(TEXTS) for name in results}
    pieces = packing.pack(packing.token_pieces(odd, os.path.join(folder, "byte_bpe_50k.json")))
    assert pieces.where("piece = 0").count() == len(TEXTS)
    assert divergence.source_divergence(odd).where("part = 'pair'").count() == 4


def test_repeated_rows_count_once_or_as_copies(spark, odd):
    alike = similarity.near_duplicates(odd).where("doc_id in (3, 9)").select("doc_id", "class_id", "n_links").collect()
    assert sorted(map(tuple, alike)) == [(3, 3, 0)] * 3 + [(9, 3, 0)]
    # A document recorded twice, with a notice that many pages share.
    pages = [(i, prose(i, 60) + "\nAll rights reserved by the owners of this site") for i in range(40, 80)]
    rows = [(i, t, None, "s", None, *["x"] * 4, 1, *["x"] * 4) for i, t in [*pages, pages[0]]]
    verdicts = quality.line_quality(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(verdicts) == 41 and all(r.kept and r.removed_lines == [1] and r.removed_words == 9 for r in verdicts)
    cut = repeats.remove_repeats(odd).where("doc_id = 3 or doc_id is null").collect()
    whole = {len(t.encode()) for i, t in TEXTS[:2]} | {0, len(TEXTS[4][1].encode())}
    assert {len(r.kept_bytes) for r in cut} == whole  # both rows of the repeated text are emptied


def test_pipeline_neither_loses_nor_multiplies_rows(spark, odd):
    docs, counts = odd, []
    for name, stage in STAGES:
        docs = stage(spark, docs, "")
        counts.append(docs.count() if name != "packed sequences" else docs.where("piece = 0").count())
        assert name == "packed sequences" or docs.columns == odd.columns
    assert counts[0] == 9  # three rows have no text
    assert counts[1] == counts[0] and counts[2] == counts[3] == counts[4] == 7  # equal texts become one
