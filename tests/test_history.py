"""Figures over time and the dispatch plan, against results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from servicegrid.jobs import history, reports
from servicegrid.operators.ranking import numbered_within
from servicegrid.plans.state import status_periods
from servicegrid.plans.triage import plan_backlog
from servicegrid.schemas import SCENARIO_CHANGES
from tests.seed import AS_OF, Seed, ts
from tests.test_plans import plan


@pytest.fixture
def seed(spark):
    return Seed(spark)


def landed(row: tuple, day: str) -> tuple:
    return (*row[:-2], ts(f"{day} 10:00:00"), row[-1])


def test_figures_follow_the_landing_day(spark, tmp_path, seed):
    # Everything lands on 5 June but for the first incident, whose history is spread out.
    first = seed.incidents[0]
    assert first[0] == "INC-31"
    older = (*first[:4], "CLOSED", *first[5:12], ts("2026-06-01 00:00:00"), ts("2026-06-04 10:00:00"), 900)
    newer = (*first[:4], "open", *first[5:12], ts("2026-06-02 00:00:00"), ts("2026-06-03 10:00:00"), 800)
    seed.incidents += [older, newer, newer]
    seed.orders = [landed(r, "2025-12-31") for r in seed.orders]
    got = history.kpi_history(spark, seed.write(str(tmp_path)), AS_OF, "2026-06-02").collect()
    days = {r.day: tuple(r)[1:] for r in got}
    assert sorted(days) == [dt.date(2026, 6, d) for d in (2, 3, 4, 5)]
    assert days[dt.date(2026, 6, 2)] == (0, 0, 2, 0)  # orders landed earlier count from the first day
    assert days[dt.date(2026, 6, 3)] == (1, 1, 2, 0)
    assert days[dt.date(2026, 6, 4)] == (1, 1, 2, 0)  # the closed version is older than the open one
    assert days[dt.date(2026, 6, 5)] == (4, 1, 2, 3)
    assert days[dt.date(2026, 6, 5)] == tuple(reports.executive_summary(spark, str(tmp_path), AS_OF).first())


def test_every_batch_starts_where_the_one_before_ended(spark, tmp_path, seed):
    root = seed.write(str(tmp_path))

    def change(change_id, batch, entity, key, status, updated_at, severity=None):
        values = {"change_id": change_id, "batch_no": batch, "scenario": f"made-up-{batch}", "entity": entity,
                  "entity_id": key, "status": status, "severity": severity, "updated_at": updated_at}
        return tuple(values.get(name) for name in SCENARIO_CHANGES.fieldNames())

    late = ts("2026-06-05 11:00:00")
    rows = [
        change(1, 1, "incident", "INC-90", "open", late, "p1"),  # new
        change(2, 1, "incident", "INC-31", "CLOSED", None, "P1"),  # no time counts as the reporting instant
        change(3, 1, "technician", "T-1", "OFF_DUTY", late),
        change(4, 2, "incident", "INC-31", "OPEN", late, "P1"),  # older than what batch 1 brought
        change(5, 2, "incident", "INC-90", "CLOSED", late, "P1"),  # as old, but a later batch
        change(6, 3, "account", "ACC-11", "x", late),  # no figure depends on accounts
        change(7, 4, "order", "ORD-74", "provisioning", late),
        change(8, 4, "order", "ORD-74", "PENDING", late),
        change(9, 4, "order", "ORD-71", "ACTIVE", ts("2020-01-01 00:00:00")),
    ]
    spark.createDataFrame([*rows, rows[0]], SCENARIO_CHANGES).write.parquet(f"{root}/scenario_changes.parquet")
    out = f"{tmp_path}/landing"
    got = {(r.batch_no, r.metric): (r.before, r.after, r.delta) for r in history.kpi_delta_by_scenario(spark, root, AS_OF, out).collect()}
    assert len(got) == 16
    assert got[1, "total_open_incidents"] == (4, 4, 0) and got[1, "open_p1_incidents"] == (1, 1, 0)
    assert got[1, "available_technicians"] == (3, 2, -1)
    assert got[2, "total_open_incidents"] == (4, 3, -1) and got[2, "open_p1_incidents"] == (1, 0, -1)
    assert got[3, "total_open_incidents"] == (3, 3, 0)
    assert got[4, "orders_in_provisioning"] == (2, 2, 0)
    appended = spark.read.parquet(f"{out}/incident_log.parquet")
    assert appended.count() == 4 and appended.agg(F.min("_seq")).first()[0] > max(r[-1] for r in seed.incidents)


def test_plan_gives_the_most_urgent_incident_the_most_skilled_technician(spark):
    incidents = [
        ("I-1", "HARBOR", "P2", "OPEN", "2026-06-01 00:00:00"), ("I-2", "HARBOR", "P1", "OPEN", None),
        ("I-3", "HARBOR", "P1", "DISPATCHED", "2026-06-03 00:00:00"), ("I-4", "HARBOR", None, "OPEN", "2026-01-01 00:00:00"),
        ("I-5", "HARBOR", "P1", "RESOLVED", None), ("I-6", "HARBOR", "P1", "OPEN", None), ("I-7", None, "P1", "OPEN", None),
        ("I-8", "SUMMIT", "P1", "OPEN", None),
    ]
    schema = "incident_id string, market string, severity string, status string, opened_at string"
    effective = spark.createDataFrame(incidents, schema).withColumn("title", F.lit("t"))
    technicians = spark.createDataFrame(
        [("T-1", "HARBOR", "L1", "AVAILABLE"), ("T-2", "HARBOR", "L3", "AVAILABLE"), ("T-3", "HARBOR", None, "AVAILABLE"),
         ("T-4", "HARBOR", "L3", "OFF_DUTY"), ("T-5", None, "L3", "AVAILABLE")],
        "technician_id string, market string, skill_level string, status string",
    ).withColumn("technician_name", F.col("technician_id"))
    links = spark.createDataFrame(
        [("I-6", "T-4", "PROPOSED", None), ("I-1", "T-4", "COMPLETED", None)],
        "incident_id string, technician_id string, assignment_status string, assigned_at timestamp",
    )
    got = {(r.market, r.position): (r.incident_id, r.technician_id) for r in plan_backlog(effective, technicians, links).collect()}
    assert got == {
        ("HARBOR", 1): ("I-3", "T-2"), ("HARBOR", 2): ("I-2", "T-1"), ("HARBOR", 3): ("I-1", "T-3"),
        ("HARBOR", 4): ("I-4", None), (None, 1): ("I-7", None), ("SUMMIT", 1): ("I-8", None),
    }


def test_a_market_with_a_third_of_all_rows_is_numbered_across_tasks(spark):
    rows = spark.range(30_000).select(
        F.when(F.col("id") % 3 == 0, "HOT").when(F.col("id") % 300 == 1, None).otherwise((F.col("id") % 50).cast("string")).alias("market"),
        F.hash("id").alias("value"), "id",
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # these few rows would fit one task
    try:
        got = numbered_within(rows, ["market"], [F.col("value"), F.col("id")]).withColumn("task", F.spark_partition_id())
        tasks = got.where("market = 'HOT'").select("task").distinct().count()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    expected = {}
    for r in sorted(rows.collect(), key=lambda r: (r.value, r.id)):
        expected.setdefault(r.market, []).append(r.id)
    places = {r.id: (r.market, r.position) for r in got.collect()}
    assert places == {i: (market, k) for market, ids in expected.items() for k, i in enumerate(ids, 1)}
    assert tasks > 1


def test_periods_join_where_a_day_goes_on_as_the_last_one_ended(spark):
    # (day, hour, status): the first day ends open, two days go on so, one of them all day.
    versions = [(1, 1, "OPEN"), (1, 2, None), (1, 3, None), (1, 4, "open"), (2, 1, "OPEN"), (4, 1, "Open"), (4, 2, "CLOSED"), (4, 2, "OPEN"), (9, 0, "OPEN"), (9, 1, "CLOSED")]
    rows = [("I", s, ts(f"2026-05-0{d} 0{h}:00:00"), k) for k, (d, h, s) in enumerate(versions)]
    rows += [rows[1], rows[4], ("J", None, None, 50)]
    log = spark.createDataFrame(rows, "incident_id string, status string, updated_at timestamp, _seq bigint")
    got = [tuple(r) for r in status_periods(log, AS_OF).orderBy("incident_id", "period_no").collect()]
    starts = ["01 01", "01 02", "01 04", "04 02", "04 02", "09 01"]
    times = [dt.datetime.fromisoformat(f"2026-05-{t}:00:00") for t in starts]
    assert [(r[1], r[2], r[3]) for r in got[:-1]] == [
        (k, s, t) for k, (s, t) in enumerate(zip(["OPEN", None, "OPEN", "CLOSED", "OPEN", "CLOSED"], times), 1)
    ]
    assert [r[4] for r in got[:-1]] == [*times[1:], None]
    assert [r[5] for r in got[:4]] == [3600, 7200, 70 * 3600, 0]
    assert got[-1][:3] == ("J", 1, None) and got[-1][5] == 0


def test_a_hot_incident_is_spread_over_its_days(spark):
    log = spark.range(20_000).select(
        F.when(F.col("id") % 3 == 0, "HOT").otherwise(F.col("id").cast("string")).alias("incident_id"),
        F.when(F.col("id") % 2 == 0, "OPEN").otherwise("CLOSED").alias("status"),
        (F.timestamp_seconds(F.lit(1_770_000_000) + F.col("id") * 500)).alias("updated_at"), F.col("id").alias("_seq"),
    )
    periods = status_periods(log, AS_OF)
    assert periods.where("incident_id = 'HOT'").agg(F.max("period_no"), F.count_distinct("period_no")).first()[:] == (6667, 6667)
    assert "hashpartitioning(incident_id" in plan(periods) and ", day" in plan(periods)
