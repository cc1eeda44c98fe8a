"""Response times and deliveries, against results worked out by hand."""

from __future__ import annotations

import pytest

from servicegrid.plans.service_levels import crew_coverage, incident_timeline, order_delivery_record, response_times
from tests.seed import AS_OF, ts

INCIDENT = "incident_id string, market string, severity string, status string, opened_at string, updated_at timestamp, _seq long"
ORDER = (
    "order_id string, customer_account_id string, service_type string, status string, market string, promised_date string, "
    "updated_at timestamp, _seq long"
)


def test_hours_count_to_the_first_time_a_stage_is_reached(spark):
    def version(n, status, hour, seq, market=None):
        return (f"I-{n}", market, "p1", status, "2026-06-01T00:00:00Z", ts(f"2026-06-01 {hour:02}:00:00"), seq)

    rows = [version(n, "dispatched", n, n) for n in (1, 2, 3, 10)]
    rows += [version(1, "CLOSED", 4, 20), version(1, "OPEN", 5, 21), version(1, "RESOLVED", 9, 22), version(1, "RESOLVED", 9, 22)]
    rows += [version(5, "OPEN", 1, 30, "east"), ("I-6", None, "P1", "CLOSED", None, ts("2026-06-01 01:00:00"), 31)]
    got = {(r.market, r.stage): tuple(r)[3:] for r in response_times(spark.createDataFrame(rows, INCIDENT), AS_OF).collect()}
    assert got == {
        (None, "dispatch"): (4, 4, 4.0, 2.5, pytest.approx(7.9)),
        (None, "resolution"): (4, 1, 4.0, 4.0, 4.0),
        ("EAST", "dispatch"): (1, 0, None, None, None),
        ("EAST", "resolution"): (1, 0, None, None, None),
    }


def test_orders_are_judged_by_their_first_promise(spark):
    def version(key, status, promised, day, seq):
        return (key, "A-1", "fiber", status, "east", promised, ts(f"2026-05-{day:02} 23:30:00"), seq)

    rows = [
        version("moved", "PLACED", None, 1, 1), version("moved", "PLACED", "2026-05-10", 2, 2),
        version("moved", "ACTIVE", "2026-05-20", 14, 3), version("moved", "ACTIVE", "2026-05-20", 25, 4),
        version("punctual", "active", "2026-05-14", 14, 5), version("waiting", "PLACED", "2026-05-30", 1, 6),
        version("cancelled", "CANCELLED", "2026-05-30", 1, 7), version("unpromised", "ACTIVE", None, 1, 8),
    ]
    row = order_delivery_record(spark.createDataFrame(rows + rows, ORDER), AS_OF).collect()
    assert [tuple(r) for r in row] == [("EAST", "FIBER", 5, 3, 1, 1, 1, 1, 4.0)]


def test_crews_and_other_incidents_count_where_they_were(spark):
    def at(hour):
        return ts(f"2026-06-01 {hour}:00")

    crews = spark.createDataFrame([
        ("T-1", "east", "available", at("01:00"), 1), ("T-1", "east", "OFF_DUTY", at("03:00"), 2),
        ("T-2", "west", "AVAILABLE", at("01:00"), 3), ("T-2", "east", "AVAILABLE", at("02:00"), 4), ("T-3", None, "AVAILABLE", at("01:00"), 5),
    ], "technician_id string, market string, status string, updated_at timestamp, _seq long")
    cases = spark.createDataFrame([
        ("I-1", "east", "OPEN", at("02:00"), 1), ("I-2", "east", "OPEN", at("01:30"), 2), ("I-2", "east", "CLOSED", at("02:00"), 3),
        ("I-3", "east", "OPEN", at("05:00"), 4), ("I-3", "east", "OPEN", at("05:00"), 4),
    ], "incident_id string, market string, status string, updated_at timestamp, _seq long")
    opened = [("I-1", "EAST", at("02:00")), ("I-2", "EAST", at("01:30")), ("I-3", "EAST", at("02:30")), ("I-4", None, at("02:30")), ("I-5", "EAST", None)]
    incidents = spark.createDataFrame([(i, m, "P1", t) for i, m, t in opened], "incident_id string, market string, severity string, opened_at timestamp")
    got = {r.incident_id: (r.available_technicians, r.open_incidents) for r in crew_coverage(incidents, cases, crews, AS_OF).collect()}
    assert got == {"I-1": (2, 0), "I-2": (1, 0), "I-3": (2, 1), "I-4": (0, 0), "I-5": (None, None)}


def test_timeline_shows_the_status_at_each_event(spark):
    def at(day, hour=0):
        return ts(f"2026-06-0{day} {hour:02}:00:00")

    log = spark.createDataFrame(
        [("I-1", "open", at(1, 8), 1), ("I-1", "OPEN", at(1, 9), 2), ("I-1", None, at(3, 8), 3), ("I-1", None, at(3, 8), 3)],
        "incident_id string, status string, updated_at timestamp, _seq long",
    )
    link = ("I-1", "T-1", "PROPOSED", at(2), "made-up-user")
    links = spark.createDataFrame([link, link], "incident_id string, technician_id string, assignment_status string, assigned_at timestamp, assigned_by string")
    edit = "incident_id string, status string, ops_notes string, updated_at timestamp, updated_by string"
    edits = spark.createDataFrame([("I-1", "CLOSED", "", at(1, 7), "a"), ("I-9", "OPEN", None, None, "b")], edit)
    mirror = spark.createDataFrame([("I-1", "OPEN", None, at(3, 8), "c")], edit)
    texts = ["incident_id=I-1, status=x", "PROPOSED incident_id=I-1", "market=EAST, incident_id=I-1"]
    calls = spark.createDataFrame([(q, at(1, 8), "u", "tool") for q in texts], "query_text string, created_at timestamp, user_id string, tool_name string")
    got = incident_timeline(log, links, edits, mirror, calls, AS_OF).select("incident_id", "source", "action", "detail", "own_status").collect()
    assert sorted(map(tuple, got), key=str) == sorted([
        ("I-1", "status", "OPEN", None, "OPEN"), ("I-1", "status", None, None, None),
        ("I-1", "assignment", "PROPOSED", "T-1", "OPEN"), ("I-1", "assignment", "PROPOSED", "T-1", "OPEN"),
        ("I-1", "writeback", "CLOSED", "", None), ("I-9", "writeback", "OPEN", None, None), ("I-1", "mirror", "OPEN", None, None),
        ("I-1", "audit", "tool", texts[0], "OPEN"), ("I-1", "audit", "tool", texts[1], "OPEN"),
    ], key=str)
