"""A shift's writes as one job, and reports over the board it stores. Rows are made up."""

from __future__ import annotations

import pytest

from servicegrid.jobs import reports, state, writeback
from servicegrid.schemas import AUDIT_LOG, DISPATCH_REQUESTS, OPS_MIRROR, STATUS_EDITS
from tests.seed import AS_OF, Seed, ts
from tests.test_plans import plan

NOW = ts("2026-06-05 11:00:00")


@pytest.fixture
def root(spark, tmp_path):
    seed, root = Seed(spark), str(tmp_path / "in")
    seed.writeback.append(("INC-34", "OPEN", None, NOW, None))
    seed.write(root)
    tables = {
        "ops_mirror": ([("INC-31", "CLOSED", None, "", NOW, None), ("INC-32", "open", None, None, NOW, "x"), ("INC-?", "OPEN", None, None, NOW, None)], OPS_MIRROR),
        "status_edits": ([(1, "INC-31", "OPEN", None, None, NOW), (2, "INC-32", "CLOSED", "", None, NOW), (3, "INC-36", "RESOLVED", None, None, NOW)], STATUS_EDITS),
        "dispatch_requests": (
            [(7, "INC-32", "T-1", None, None, NOW), (7, "INC-32", "T-1", None, None, NOW), (8, "INC-35", "T-2", "u", "go", NOW), (9, "INC-31", "T-1", None, None, NOW)],
            DISPATCH_REQUESTS,
        ),
        "audit_log": (
            [("a1", 7, "desk", "assign_technician", "u", "PROPOSED incident_id=INC-32, technician_id=T-1", None, NOW),
             ("a2", 8, "desk", "assign_technician", "u", "incident_id=INC-35, technician_id=T-2", None, NOW)],
            AUDIT_LOG,
        ),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{root}/{name}.parquet")
    return root


def test_shift_writes_change_the_figures_once(spark, root, tmp_path):
    first, second = str(tmp_path / "first"), str(tmp_path / "second")
    got = {r.market: tuple(r)[1:] for r in writeback.apply_shift_writes(spark, root, AS_OF, first).collect()}
    # HARBOR: 33 is dispatched, 36 in progress without a mirror row (its edit has no notes); 32 counts
    # once it is dispatched, as does the closed 35. SUMMIT: 31 is reopened, 34 open by writeback only.
    assert got == {"HARBOR": (2, 2, 2, 4, 1, 3), "SUMMIT": (0, 1, 1, 2, 1, 1)}
    log = spark.read.parquet(f"{first}/agent_audit_log")
    assert log.count() == 5 and log.select("request_id", "tool_name", "query_text").distinct().count() == 5

    again = {r.market: tuple(r)[1:] for r in writeback.apply_shift_writes(spark, root, AS_OF, second, previous=first).collect()}
    assert {m: r[1::2] for m, r in again.items()} == {m: r[1::2] for m, r in got.items()}
    assert all(r[0::2] == r[1::2] for r in again.values())
    for name in ("service_incident_ops", "service_incident_ops_writeback", "bridge_incident_technician", "agent_audit_log", "dispatch_board"):
        a, b = (spark.read.parquet(f"{folder}/{name}") for folder in (first, second))
        assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty(), name
    with pytest.raises(ValueError, match="new folder"):
        writeback.apply_shift_writes(spark, root, AS_OF, first, previous=first)


def test_lists_read_the_stored_board(spark, root, tmp_path):
    built = {f: [tuple(r) for r in f(spark, root, AS_OF).collect()] for f in (reports.list_board, reports.open_board_priority)}
    stored, newer = str(tmp_path / "stored"), str(tmp_path / "newer")
    state.bootstrap_service_state(spark, root, AS_OF, out=stored)
    state.refresh_entities(spark, root, AS_OF, out=newer)
    try:
        spark.conf.set("servicegrid.stateDir", stored)
        for report, rows in built.items():
            lists = report(spark, root, AS_OF)
            assert [tuple(r) for r in lists.collect()] == rows
            assert "customer_account_id" not in plan(lists)
        # A board older than the tables it shows is not used.
        spark.conf.set("servicegrid.stateDir", f"{newer},{stored}")
        assert "customer_account_id" in plan(reports.list_board(spark, root, AS_OF))
    finally:
        spark.conf.unset("servicegrid.stateDir")
