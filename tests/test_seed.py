"""Expected results worked out by hand for the small set of service data."""

from __future__ import annotations

import pytest

from servicegrid.plans import board, metrics, reports, state, triage
from tests.seed import AS_OF, Seed, ts


def current(seed: Seed) -> dict:
    logs = seed.logs()
    inc = state.current_incidents(logs["incident_log"], AS_OF)
    return {
        "incidents": inc,
        "accounts": state.current_accounts(logs["account_log"], AS_OF),
        "orders": state.current_orders(logs["order_log"], AS_OF),
        "technicians": state.current_technicians(logs["technician_log"], AS_OF),
        "assignments": logs["incident_assignments"],
        "writeback": logs["ops_writeback"],
        "effective": state.effective_incidents(inc, logs["ops_writeback"]),
    }


def summary(t: dict) -> tuple:
    row = metrics.executive_summary(t["incidents"], t["orders"], t["technicians"]).first()
    return tuple(row)


@pytest.fixture
def seed(spark):
    return Seed(spark)


def test_headline_numbers(seed):
    assert summary(current(seed)) == (4, 1, 2, 3)


def test_live_headline_numbers(seed):
    # The console closed INC-32 and reopened INC-35 (P1); two incidents come from the feeds.
    seed.writeback += [("INC-32", "CLOSED", None, ts("2026-06-05 10:00:00"), "desk"), ("INC-35", "OPEN", None, ts("2026-06-05 10:00:00"), "desk")]
    seed.add_incident("INC-L1", "ACC-11", "HARBOR", "P1", "CLOSED", "2026-06-05 11:00:00", updated_at="2026-06-05 11:30:00")
    seed.add_incident("INC-S2", "ACC-11", "HARBOR", "P2", "OPEN", "2026-06-05 11:00:00", updated_at="2026-06-05 11:20:00")
    t = current(seed)
    live = reports.live_kpis(t["effective"], t["orders"], t["technicians"]).first()
    assert tuple(live)[:5] == (5, 2, 2, 3, 2)
    assert live.last_gold_update.isoformat() == "2026-06-05T11:30:00"


def test_open_by_market_and_severity(seed):
    rows = metrics.open_incidents_by_market(current(seed)["incidents"]).collect()
    assert sorted((r.market, r.severity, r.open_incidents) for r in rows) == [
        ("HARBOR", "P2", 1), ("HARBOR", "P3", 1), ("HARBOR", "P4", 1), ("SUMMIT", "P1", 1),
    ]


def test_hours_to_resolve(seed):
    rows = metrics.incident_mttr(current(seed)["incidents"], AS_OF).collect()
    got = {(r.market, r.service_type): (r.avg_hours_to_resolve, r.incident_count) for r in rows}
    assert got == {
        ("SUMMIT", "ENTERPRISE"): (10.0, 1),
        ("HARBOR", "COPPER"): (36.0, 2),  # 48 and 24 hours so far
        ("HARBOR", "WIRELESS"): (6.0, 1),
        ("SUMMIT", "FIBER"): (6.0, 1),
        ("HARBOR", "FIBER"): (12.0, 1),
    }


def test_orders_on_track(seed):
    rows = metrics.order_fulfillment_sla(current(seed)["orders"], AS_OF).collect()
    got = {(r.market, r.service_type, r.status): (r.order_count, r.on_track_count) for r in rows}
    assert got == {
        ("HARBOR", "FIBER", "PROVISIONING"): (1, 0),
        ("SUMMIT", "ENTERPRISE", "PROVISIONING"): (1, 1),
        ("HARBOR", "COPPER", "ACTIVE"): (1, 0),
        ("SUMMIT", "FIBER", "PENDING"): (1, 0),
    }


def test_utilization_and_availability(seed):
    t = current(seed)
    util = metrics.technician_utilization(t["technicians"], t["assignments"]).collect()
    assert len(util) == 5
    active = {(r.market, r.status, r.skill_level) for r in util if r.active_assignments}
    assert active == {("SUMMIT", "AVAILABLE", "L2"), ("SUMMIT", "DISPATCHED", "L1")}
    avail = {r.market: r for r in reports.technician_availability(t["technicians"]).collect()}
    assert {m: r.available_count for m, r in avail.items()} == {"HARBOR": 2, "SUMMIT": 1}
    assert avail["SUMMIT"].busy_count == 1


def test_incidents_opened_by_day(seed):
    rows = reports.incident_trend(current(seed)["incidents"], AS_OF).collect()
    assert {r.day.day: r.incidents for r in rows} == {1: 1, 2: 1, 3: 1, 4: 1, 5: 2}


def test_board_and_console_order(seed):
    t = current(seed)
    b = board.dispatch_board(t["incidents"], t["accounts"], t["technicians"], t["assignments"])
    linked = {r.incident_id: r.technician_id for r in b.collect()}
    assert linked == {"INC-31": "T-4", "INC-32": None, "INC-33": "T-5", "INC-34": None, "INC-35": None, "INC-36": None}
    listed = board.list_board(b, t["writeback"]).orderBy("rank").collect()
    assert [r.incident_id for r in listed] == ["INC-31", "INC-32", "INC-33", "INC-36"]


def test_recommendation_and_validation(seed, spark):
    t = current(seed)
    req = spark.createDataFrame([(1, "HARBOR", None, None)], "request_id bigint, market string, "
                                "min_skill_level string, requested_at timestamp")
    rec = triage.recommend_technicians(req, t["technicians"]).orderBy("rank").collect()
    assert [r.technician_id for r in rec] == ["T-1", "T-2"]
    asks = spark.createDataFrame(
        [(n, "INC-32", tech, None, None, None) for n, tech in enumerate(("T-1", "T-3", "T-4", "T-9"))],
        "request_id bigint, incident_id string, technician_id string, user_id string, "
        "ops_notes string, requested_at timestamp",
    )
    out = {r.request_id: r for r in triage.validate_dispatch(asks, t["effective"], t["technicians"]).collect()}
    assert [(out[n].valid, out[n].warning, out[n].error) for n in range(4)] == [
        (True, False, None), (True, True, None), (False, False, "market_mismatch"), (False, False, "technician_not_found"),
    ]
    assert "assign Noor Haddad (T-1) to INC-32 (P2 · No dial tone at O'Shea's)" in out[0].reasoning


def test_account_exposure(seed):
    t = current(seed)
    rows = reports.account_exposure(t["accounts"], t["effective"], t["orders"], AS_OF).collect()
    got = {r.account_id: (r.open_incidents, r.open_p1_incidents, r.orders_in_provisioning, r.overdue_orders) for r in rows}
    assert got == {"ACC-11": (1, 0, 1, 1), "ACC-12": (2, 0, 0, 0), "ACC-21": (1, 1, 1, 0), "ACC-22": (0, 0, 0, 0)}


def test_status_periods(seed):
    seed.add_incident("INC-31", "ACC-21", "SUMMIT", "P1", "open", "2026-06-05 02:00:00", updated_at="2026-06-05 03:00:00")
    seed.add_incident("INC-31", "ACC-21", "SUMMIT", "P1", "RESOLVED", "2026-06-05 02:00:00", updated_at="2026-06-05 04:00:00")
    rows = state.status_periods(seed.logs()["incident_log"], AS_OF).where("incident_id = 'INC-31'").orderBy("period_no")
    assert [(r.period_no, r.status, r.seconds) for r in rows.collect()] == [(1, "OPEN", 7200), (2, "RESOLVED", 28800)]


def test_changes_move_the_headline_numbers(seed):
    seed.add_incident("INC-50", "ACC-22", "SUMMIT", "P1", "OPEN", "2026-06-05 11:30:00")
    seed.add_order("ORD-71", "ACC-11", "FIBER", "ACTIVE", "HARBOR", "2026-06-04")
    assert summary(current(seed)) == (5, 2, 1, 3)
    seed.add_incident("INC-31", "ACC-21", "SUMMIT", "P1", "CLOSED", "2026-06-05 02:00:00")
    assert summary(current(seed)) == (4, 1, 1, 3)
