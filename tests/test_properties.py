"""Properties checked against brute force on generated rows (made up for the test)."""

from __future__ import annotations

import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from servicegrid.operators.dedup import fold_latest, latest_by_key
from servicegrid.operators.joins import left_join_fanout
from servicegrid.operators.ranking import ranked, top_k

ROW = st.tuples(
    st.sampled_from(["a", "b", "c", None]),
    st.one_of(st.none(), st.integers(0, 5)),
    st.integers(0, 50),
)


def brute_latest(rows):
    best = {}
    for key, t, seq in rows:
        score = (t is not None, t if t is not None else 0, seq)
        if key not in best or score > best[key][0]:
            best[key] = (score, (key, t, seq))
    return sorted((v[1] for v in best.values()), key=repr)


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(ROW, min_size=1, max_size=40), st.integers(1, 5))
def test_latest_by_key_ignores_order_and_partitioning(spark, rows, parts):
    seqd = [(k, t, i) for i, (k, t, _) in enumerate(rows)]
    random.Random(parts).shuffle(seqd)
    df = spark.createDataFrame(seqd, "k string, t int, s int").repartition(parts)
    want = brute_latest(seqd)
    for fn in (latest_by_key, fold_latest):
        got = sorted((tuple(r) for r in fn(df, ["k"], ["t", "s"]).collect()), key=repr)
        assert got == want


def sort_key(row):
    """a descending, b ascending with NULL first, then id."""
    _id, a, b = row
    return (-a, (b is not None, b or 0), _id)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.integers(0, 9), st.one_of(st.none(), st.integers(0, 3))), max_size=60),
       st.integers(1, 7))
def test_ranked_matches_a_global_sort(spark, values, parts):
    rows = [(i, a, b) for i, (a, b) in enumerate(values)]
    df = spark.createDataFrame(rows, "id int, a int, b int").repartition(parts)
    order = [F.col("a").desc(), F.col("b").asc_nulls_first(), F.col("id").asc()]
    got = sorted((r.rank, r.id) for r in ranked(df, order).collect())
    want = [(i + 1, r[0]) for i, r in enumerate(sorted(rows, key=sort_key))]
    assert got == want
    top = sorted((r.rank, r.id) for r in top_k(df, order, 5).collect())
    assert top == want[:5]


def test_left_join_fanout_equals_left_join(spark):
    one = spark.createDataFrame([("x", 1), ("y", 2), (None, 3), ("z", 4)], "k string, v int")
    many = spark.createDataFrame(
        [("x", "p"), ("x", "q"), ("x", "q"), ("z", None), (None, "n"), ("w", "r")], "k string, m string"
    )
    got = sorted((tuple(r) for r in left_join_fanout(one, many, ["k"]).collect()), key=repr)
    want = sorted((tuple(r) for r in one.join(many, "k", "left").select("k", "v", "m").collect()), key=repr)
    assert got == want


def test_ranked_without_shuffle_reuse(spark):
    rows = [(i, i % 7, None if i % 5 == 0 else i % 3) for i in range(200)]
    df = spark.createDataFrame(rows, "id int, a int, b int").repartition(6)
    order = [F.col("a").desc(), F.col("b").asc_nulls_first(), F.col("id").asc()]
    want = [(i + 1, r[0]) for i, r in enumerate(sorted(rows, key=sort_key))]
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = sorted((r.rank, r.id) for r in ranked(df, order).collect())
    finally:
        spark.conf.set("spark.sql.exchange.reuse", "true")
    assert got == want
