"""Periodic runs against a plain search over all periods, on small rows made up for the test."""

import re

import numpy as np
from pyspark.sql import functions as F

from servicegrid.llm.periodic import collapse_runs, strongest_run

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, runs string, n_words string"


def plain_runs(words):
    """Try every period at every place; keep stretches that no shorter period explains."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = q
        while i < len(words):
            if words[i] != words[i - q]:
                i += 1
                continue
            end = i
            while end < len(words) and words[end] == words[end - q]:
                end += 1
            if end - i + q >= max(6, 4 * q):
                found.setdefault((i - q, end - i + q), q)
            i = end
    return sorted((start, length, q) for (start, length), q in found.items())


def texts():
    rnd = np.random.default_rng(5)
    made = [None, "", " \n\t ", "one", "x " * 5, "x " * 6, "a b " * 3 + "a", "a b\n" * 4, "a b a b a b a b c a b a b a b a b"]
    for i in range(400):  # few different words, so runs of all kinds meet and overlap
        made.append(" ".join(rnd.choice(list("abcd")[: 2 + i % 3], rnd.integers(1, 60))))
    for p in (3, 7, 16, 17, 40):
        period = [f"é{k}" for k in rnd.integers(0, 30, p)]
        made.append(" ".join(["start", *(period * 6)[: 5 * p + 2], "end", *period * 2]))
    return [*made, "same " * 30_000, ("long " + "w" * 5000 + " ") * 300]


def test_runs_and_collapsed_texts_match_a_plain_search(spark):
    rows = [(i if i % 50 else None, text, "x", "y") for i, text in enumerate(texts())]
    rows += rows[:12]
    got = collapse_runs(spark.createDataFrame(rows, SCHEMA).repartition(3)).withColumn("best", strongest_run()).collect()
    expected = []
    for doc_id, text, *_ in rows:
        words = WORD.findall(text or "")
        runs = plain_runs(words) if len(words) < 20_000 else [(0, len(words), 1)]
        gone = {i for start, length, q in runs for i in range(start + q, start + length)}
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=None)
        expected.append((doc_id, len(words), runs, best, " ".join(w for i, w in enumerate(words) if i not in gone)))
    found = [(r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.best and tuple(r.best), r.text) for r in got]
    assert sorted(found, key=repr) == sorted(expected, key=repr)


def test_no_rows(spark):
    assert collapse_runs(spark.createDataFrame([], SCHEMA)).withColumn("n", F.size("runs")).count() == 0
