"""Physical plan shapes that the design relies on."""

from __future__ import annotations

import contextlib
import io
import os

import pytest
from pyspark.sql import functions as F

from servicegrid.jobs import reports, state, triage
from servicegrid.operators.digests import changed_keys, key_digests
from servicegrid.plans import board


def plan(df) -> str:
    """The physical plan as `explain()` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_no_python_in_any_plan(spark, folder):
    for fn in (reports.list_board, reports.executive_summary, triage.recommend_technicians,
               triage.validate_dispatch, reports.open_incidents, state.effective_incidents):
        text = plan(fn(spark, folder))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_latest_version_limits_each_key_before_the_shuffle(spark, folder):
    text = plan(state.current_incidents(spark, folder))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_top_k_reports_use_a_distributed_top_k(spark, folder):
    assert "TakeOrderedAndProject" in plan(triage.search_incidents(spark, folder))


def test_scans_read_only_needed_columns(spark, folder):
    text = plan(reports.executive_summary(spark, folder))
    assert "description" not in text and "title" not in text


def test_recommendation_keeps_five_per_market_before_the_shuffle(spark, folder):
    text = plan(triage.recommend_technicians(spark, folder))
    assert "WindowGroupLimit" in text


SKEW_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def test_hot_account_and_hot_incident_are_split_across_tasks(spark):
    # Made-up board input: one account owns a third of the incidents and one
    # incident holds a third of the links.
    n = 30000
    ts = F.lit("2026-06-05 00:00:00").cast("timestamp")
    inc = spark.range(n).select(
        F.concat(F.lit("INC-"), F.col("id")).alias("incident_id"),
        F.when(F.col("id") % 3 == 0, F.lit("ACC-HOT"))
        .otherwise(F.concat(F.lit("ACC-"), F.col("id"))).alias("customer_account_id"),
        F.lit("M").alias("market"), F.lit("P1").alias("severity"), F.lit("OPEN").alias("status"),
        F.lit("t").alias("title"), F.lit(None).cast("string").alias("description"),
        F.lit("FIBER").alias("service_type"), ts.alias("opened_at"),
        F.lit(None).cast("timestamp").alias("resolved_at"),
        F.lit(None).cast("string").alias("assigned_technician_id"),
        F.lit(None).cast("string").alias("ops_notes"), ts.alias("updated_at"),
    )
    acc = spark.range(n).select(
        F.when(F.col("id") == 0, F.lit("ACC-HOT"))
        .otherwise(F.concat(F.lit("ACC-"), F.col("id"))).alias("account_id"),
        F.lit("a").alias("account_name"), F.lit("M").alias("market"),
        F.lit("BUSINESS").alias("tier"), ts.alias("updated_at"),
    )
    tech = spark.range(100).select(
        F.concat(F.lit("TECH-"), F.col("id")).alias("technician_id"), F.lit("x").alias("technician_name"),
        F.lit("M").alias("market"), F.lit("AVAILABLE").alias("status"), F.lit("L1").alias("skill_level"),
        ts.alias("updated_at"),
    )
    links = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit("INC-0"))
        .otherwise(F.concat(F.lit("INC-"), F.col("id"))).alias("incident_id"),
        F.concat(F.lit("TECH-"), F.col("id") % 100).alias("technician_id"),
        F.lit("CONFIRMED").alias("assignment_status"), ts.alias("assigned_at"), F.lit("x").alias("assigned_by"),
    )
    saved = {k: spark.conf.get(k, None) for k in SKEW_SETTINGS}
    try:
        for k, v in SKEW_SETTINGS.items():
            spark.conf.set(k, v)
        b = board.dispatch_board(inc, acc, tech, links)
        assert len(b.collect()) == 20000 + 10000 + 9999
        text = plan(b)
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert text.count("SortMergeJoin(skew=true)") >= 2
    assert "AQEShuffleRead skewed" in text


def test_snapshots_are_compared_in_one_grouping(spark):
    before, after = (key_digests(spark.range(n).selectExpr("cast(id as string) k", "id"), "k") for n in (5, 6))
    digests = sum(plan(df).count("HashAggregate(") for df in (before, after))
    # One grouping has a partial and a final step.
    assert plan(changed_keys(before, after, "k")).count("HashAggregate(") == digests + 2
