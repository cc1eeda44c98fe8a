"""One edge case per semantic rule that is easy to get wrong. All rows are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from servicegrid.operators.checks import orphan_rate
from servicegrid.plans import board, metrics, quality, reports, state, triage, writeback
from servicegrid.sources.landing import MissingColumnsError, read_declared
from servicegrid.schemas import INCIDENT_LOG, WRITEBACK
from tests.seed import AS_OF, Seed, ts
from tests.test_seed import current, summary


@pytest.fixture
def seed(spark):
    return Seed(spark)


def test_overlay_wins_whatever_its_age(seed):
    seed.writeback.append(("INC-31", "RESOLVED", "closed by phone", ts("2026-01-01 00:00:00"), "ops"))
    t = current(seed)
    live = reports.live_kpis(t["effective"], t["orders"], t["technicians"]).first()
    assert (live.total_open_incidents, live.open_p1_incidents) == (3, 0)
    assert summary(t) == (4, 1, 2, 3)


def test_late_older_version_loses_ties_go_to_sequence_null_time_wins(seed):
    seed.add_incident("INC-32", "ACC-12", "HARBOR", "P2", "CLOSED", "2026-06-03 12:00:00",
                      updated_at="2026-06-03 08:00:00")
    seed.add_incident("INC-33", "ACC-11", "HARBOR", "P3", "RESOLVED", "2026-06-05 06:00:00",
                      updated_at="2026-06-05 08:00:00")
    seed.add_incident("INC-36", "ACC-12", "HARBOR", "P4", "CLOSED", "2026-06-04 12:00:00",
                      updated_at=None)
    got = {r.incident_id: r for r in current(seed)["incidents"].collect()}
    assert got["INC-32"].status == "OPEN"
    assert got["INC-33"].status == "RESOLVED"
    assert got["INC-36"].status == "CLOSED"
    assert got["INC-36"].updated_at.isoformat().startswith("2026-06-05T12:00")


def test_expectations_count_and_keep_rows(seed):
    seed.add_incident("INC-40", "ACC-11", "HARBOR", "p5", "open", "2026-06-05 10:00:00")
    t = current(seed)
    report = quality.expectation_report(
        {"customer_account": t["accounts"], "service_incident": t["incidents"],
         "service_order": t["orders"], "field_technician": t["technicians"]}
    ).collect()
    got = {(r.table_name, r.rule_name): (r.passed, r.failed) for r in report}
    assert got[("service_incident", "valid_severity")] == (6, 1)
    assert got[("service_incident", "valid_status")] == (7, 0)
    assert t["incidents"].count() == 7


def test_mttr_truncates_to_whole_hours(seed, spark):
    seed.incidents.clear()
    seed.add_incident("INC-1", "ACC-11", "HARBOR", "P2", "RESOLVED", "2026-06-01 06:50:00",
                      resolved_at="2026-06-01T08:10:00Z")
    row = metrics.incident_mttr(current(seed)["incidents"], AS_OF).first()
    assert row.avg_hours_to_resolve == 1.0


def test_links_fan_out_and_count_per_pair(seed):
    seed.links.append(("INC-31", "T-5", "PROPOSED", ts("2026-06-05 08:00:00"), "agent"))
    seed.links.append(("INC-33", "T-1", "CONFIRMED", ts("2026-06-05 08:00:00"), "agent"))
    seed.add_incident("INC-41", "ACC-99", "HARBOR", "P2", "OPEN", "2026-06-05 09:00:00")
    t = current(seed)
    util = {(r.market, r.status, r.skill_level): r for r in
            metrics.technician_utilization(t["technicians"], t["assignments"]).collect()}
    row = util[("SUMMIT", "DISPATCHED", "L1")]
    assert (row.technician_count, row.distinct_technicians, row.active_assignments) == (2, 1, 2)
    rows = board.dispatch_board(t["incidents"], t["accounts"], t["technicians"], t["assignments"]).collect()
    assert sum(r.incident_id == "INC-33" for r in rows) == 2
    assert not any(r.incident_id == "INC-41" for r in rows)
    assert summary(t)[0] == 5


def test_resolved_p1_counts_in_market_health_open_p1(seed, spark):
    seed.add_incident("INC-42", "ACC-11", "HARBOR", "P1", "RESOLVED", "2026-06-05 09:00:00")
    t = current(seed)
    markets = spark.createDataFrame([("HARBOR",), ("NOWHERE",)], "market string")
    got = {r.market: tuple(r)[1:] for r in
           triage.market_health(markets, t["incidents"], t["orders"], t["technicians"]).collect()}
    assert got["HARBOR"][:2] == (3, 1)
    assert got["NOWHERE"] == (0, 0, 0, 0)


def test_on_track_ignores_status_and_null_dates(seed):
    seed.orders.clear()
    seed.add_order("O-1", "ACC-11", "FIBER", "PENDING", "HARBOR", "2026-06-05")
    seed.add_order("O-2", "ACC-11", "FIBER", "PENDING", "HARBOR", None)
    seed.add_order("O-3", "ACC-11", "FIBER", "CANCELLED", "HARBOR", "2026-07-01")
    rows = metrics.order_fulfillment_sla(current(seed)["orders"], AS_OF).collect()
    got = {r.status: (r.order_count, r.on_track_count) for r in rows}
    assert got == {"PENDING": (2, 1), "CANCELLED": (1, 1)}


def test_board_filters_before_the_limit(seed):
    seed.incidents.clear()
    for i in range(200):
        seed.add_incident(f"INC-C{i:03d}", "ACC-11", "HARBOR", "P1", "CLOSED", "2026-06-01 00:00:00")
    seed.add_incident("INC-OPEN", "ACC-11", "HARBOR", "P2", "OPEN", "2026-06-02 00:00:00")
    t = current(seed)
    b = board.dispatch_board(t["incidents"], t["accounts"], t["technicians"], t["assignments"])
    assert [r.incident_id for r in board.list_board(b, t["writeback"]).collect()] == ["INC-OPEN"]
    assert board.list_board(b, t["writeback"], statuses=" ,lower case!").count() == 0


def test_keyword_matches_percent_literally(seed):
    seed.add_incident("INC-43", "ACC-21", "SUMMIT", "P2", "OPEN", "2026-06-05 09:00:00",
                      title="Trunk at 30 percent")
    t = current(seed)
    hits = triage.search_incidents(t["effective"], keyword="30%").collect()
    assert [r.incident_id for r in hits] == ["INC-31"]
    assert triage.search_incidents(t["effective"], keyword="_").count() == 0


def test_minimum_skill_compares_upper_cased_text(seed, spark):
    t = current(seed)
    req = spark.createDataFrame([(1, "HARBOR", "l3", None), (2, "HARBOR", "L2 ", None)],
                                "request_id bigint, market string, min_skill_level string, "
                                "requested_at timestamp")
    got = {}
    for r in triage.recommend_technicians(req, t["technicians"]).collect():
        got.setdefault(r.request_id, []).append(r.technician_id)
    assert got == {1: ["T-1"], 2: ["T-1"]}


def test_note_rules_of_the_two_status_writers(seed, spark):
    seed.writeback.append(("INC-32", "OPEN", "keep me", ts("2026-06-05 08:00:00"), "ops"))
    t = current(seed)
    edits = spark.createDataFrame(
        [(1, "INC-32", "in_progress", None, None, ts("2026-06-05 09:00:00"))],
        "request_id bigint, incident_id string, status string, ops_notes string, user_id string, "
        "requested_at timestamp",
    )
    wb = {r.incident_id: r for r in writeback.upsert_overlay(t["writeback"], edits).collect()}
    assert (wb["INC-32"].status, wb["INC-32"].ops_notes, wb["INC-32"].updated_by) == (
        "IN_PROGRESS", None, "ops_console")
    mirror = state.ops_mirror(t["incidents"]).withColumn("ops_notes", F.lit("stored"))
    m = {r.incident_id: r for r in writeback.update_status(mirror, edits).collect()}
    assert (m["INC-32"].status, m["INC-32"].ops_notes, m["INC-32"].updated_by) == (
        "in_progress", "stored", "incident_triage")


def test_approving_twice_changes_nothing(seed, spark):
    t = current(seed)
    asks = spark.createDataFrame(
        [(1, "INC-32", "T-1", "u1", None, ts("2026-06-05 09:00:00")),
         (1, "INC-32", "T-1", "u1", None, ts("2026-06-05 09:00:00")),
         (2, "INC-32", "T-4", None, None, ts("2026-06-05 09:05:00"))],
        "request_id bigint, incident_id string, technician_id string, user_id string, "
        "ops_notes string, requested_at timestamp",
    )
    audit = spark.createDataFrame([], "audit_id string, request_id bigint, agent_name string, "
                                  "tool_name string, user_id string, query_text string, "
                                  "result_summary string, created_at timestamp")
    checked = triage.validate_dispatch(asks, t["effective"], t["technicians"])
    first = writeback.approve_dispatch(checked, t["assignments"], t["writeback"], audit)
    log = audit.unionByName(first["audit"])
    second = writeback.approve_dispatch(checked, first["bridge"], first["writeback"], log)
    links = [r for r in second["bridge"].collect() if r.incident_id == "INC-32"]
    assert [(r.technician_id, r.assignment_status) for r in links] == [("T-1", "CONFIRMED")]
    wb = second["writeback"].collect()
    assert [(r.incident_id, r.status, r.ops_notes) for r in wb] == [
        ("INC-32", "DISPATCHED", "Agent dispatch approved — T-1 assigned")]
    assert log.count() == 2 and second["audit"].count() == 0
    outcomes = {r.request_id: r.outcome for r in first["outcomes"].collect()}
    assert outcomes == {1: "approved", 2: "rejected"}


def test_ties_at_the_limit_keep_the_lower_id(seed):
    seed.incidents.clear()
    for i in (3, 1, 2):
        seed.add_incident(f"INC-{i}", "ACC-11", "HARBOR", "P1", "OPEN", "2026-06-05 09:00:00")
    t = current(seed)
    got = triage.search_incidents(t["effective"], limit=2).orderBy("rank").collect()
    assert [r.incident_id for r in got] == ["INC-1", "INC-2"]


def test_missing_column_is_an_error(spark, tmp_path):
    spark.createDataFrame([("INC-1",)], "incident_id string").write.parquet(str(tmp_path / "log"))
    with pytest.raises(MissingColumnsError):
        read_declared(spark, str(tmp_path / "log"), INCIDENT_LOG)
    with pytest.raises(MissingColumnsError):
        read_declared(spark, str(tmp_path / "log"), WRITEBACK)


def test_orphan_rate_of_an_empty_child_is_null(spark):
    empty = spark.createDataFrame([], "k string")
    parent = spark.createDataFrame([("a",)], "k string")
    row = orphan_rate(empty, "k", parent, "k", "c -> p", 0.01).first()
    assert (row.child_keys, row.orphans, row.orphan_pct, row.passed) == (0, 0, None, None)
