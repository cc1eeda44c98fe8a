"""Source distances against the reference SQL, on the given documents and on odd rows made up for the test."""

from pathlib import Path

import duckdb
import numpy as np
import pytest

from servicegrid.llm import divergence
from tests.compare import assert_same

REFERENCE = Path(divergence.__file__).with_name("source_divergence.sql").read_text()
SCHEMA = "doc_id bigint, text string, lang string, source string, term string, value string, terms string"


def made_documents():
    rnd = np.random.default_rng(3)
    words = ["River", "stone", "ÉTÉ", "été", "don't", "x1y", "naïve", "and", "AND", "zebra", "漢字"]
    rows = [(i, " ".join(rnd.choice(words[: 4 + i % 8], 20)), ["en", "fr", None][i % 3], f"s{i % 7}" if i % 11 else None) for i in range(600)]
    rows += [(700 + i, "rare words only" if i else None, "xx", f"s{i}") for i in range(5)]
    rows += [(None, None, None, "only here"), (None, "", "en", "no terms"), (1, "stone " * 300_000, "en", "s1"), (1, "stone " * 9, "en", "s1")]
    return [(*r, "a", "b", "c") for r in rows]


@pytest.mark.parametrize("source_block, term_block", [(32, 8192), (2, 3)])
def test_made_documents_match_the_reference(spark, monkeypatch, source_block, term_block):
    monkeypatch.setattr(divergence, "SOURCE_BLOCK", source_block)
    monkeypatch.setattr(divergence, "TERM_BLOCK", term_block)
    docs = spark.createDataFrame(made_documents(), SCHEMA).repartition(3)
    con = duckdb.connect()
    documents = docs.toArrow()
    con.register("documents", documents)
    assert_same(divergence.source_divergence(docs), con, REFERENCE)


def test_given_documents_match_the_reference(spark, data_root):
    path = f"{data_root}/sf0.001/documents.parquet"
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS FROM read_parquet('{path}')")
    assert_same(divergence.source_divergence(spark.read.parquet(path)), con, REFERENCE)


def test_no_documents(spark):
    assert divergence.source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0
