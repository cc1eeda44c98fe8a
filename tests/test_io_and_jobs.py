"""Landing writes, JSON loading, bootstrap reruns, views and replica sync. Rows are made up."""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from servicegrid.__main__ import available_jobs, main
from servicegrid.config import OPEN_STATUSES
from servicegrid.jobs import pipeline, reports, state, writeback
from servicegrid.operators.upsert import insert_missing
from servicegrid.plans import board as board_plans
from servicegrid.plans import replica
from servicegrid.plans.state import current_incidents, ops_mirror
from servicegrid.schemas import AUDIT_LOG, DISPATCH_REQUESTS, INCIDENT_LOG, OPS_MIRROR, STATUS_EDITS, TOOL_CALLS
from servicegrid.sources.landing import append_landing, load_json
from tests.compare import _key
from tests.seed import AS_OF, Seed
from tests.test_seed import current


def files(path):
    return sorted(f for f in os.listdir(path) if f.endswith(".parquet"))


def test_empty_append_writes_no_file_and_batches_keep_repeats(spark, tmp_path):
    seed = Seed(spark)
    path = str(tmp_path / "incident_log.parquet")
    log = seed.logs()["incident_log"]
    assert append_landing(log, path, INCIDENT_LOG) == 7
    before = files(path)
    assert append_landing(log.where(F.lit(False)), path, INCIDENT_LOG) == 0
    assert files(path) == before
    assert append_landing(log, path, INCIDENT_LOG) == 7
    assert spark.read.parquet(path).count() == 14


def test_json_arrays_load_text_and_times_exactly(spark, tmp_path):
    folder = tmp_path / "exports"
    folder.mkdir()
    # Made-up export: apostrophes, percent signs, accents, a NULL and an unknown key.
    (folder / "part-0.json").write_text(
        '[{"incident_id": "INC-1", "title": "Ops\' 40% — café", "description": null, '
        '"updated_at": "2026-06-05T12:00:00.123456Z", "_seq": 7, "extra": 1},\n'
        ' {"incident_id": "INC-2", "title": "plain", "updated_at": "2026-06-04T01:02:03.000001+00:00", "_seq": 8}]',
        encoding="utf-8",
    )
    (folder / "part-1.json").write_text('[{"incident_id": "INC-1", "_seq": 7}]', encoding="utf-8")
    rows = sorted(load_json(spark, str(folder), INCIDENT_LOG).collect(), key=lambda r: (r.incident_id, r.title or ""))
    assert len(rows) == 3
    assert rows[1].title == "Ops' 40% — café" and rows[1].description is None
    assert rows[1].updated_at.isoformat() == "2026-06-05T12:00:00.123456"
    assert rows[2].updated_at.isoformat() == "2026-06-04T01:02:03.000001"


def test_bootstrap_twice_gives_the_same_tables_and_views(spark, tmp_path):
    root = Seed(spark).write(str(tmp_path / "in"))
    first = {r.table_name: r.row_count for r in
             state.bootstrap_service_state(spark, root, AS_OF, out=str(tmp_path / "a")).collect()}
    second = {r.table_name: r.row_count for r in
              state.bootstrap_service_state(spark, root, AS_OF, out=str(tmp_path / "b"),
                                            previous=str(tmp_path / "a")).collect()}
    assert first == second
    assert first["dispatch_board"] == 6 and first["bridge_incident_technician"] == 3
    row = spark.sql("SELECT * FROM metric_executive_summary").first()
    assert tuple(row) == (4, 1, 2, 3)
    n = spark.sql("SELECT count(*) AS n FROM dispatch_board WHERE market = :m", args={"m": "HARBOR"}).first().n
    assert n == 4


def test_refresh_rerun_returns_the_same_report(spark, tmp_path):
    root = Seed(spark).write(str(tmp_path / "in"))
    a = sorted(tuple(r) for r in state.refresh_entities(spark, root, AS_OF, out=str(tmp_path / "a")).collect())
    b = sorted(tuple(r) for r in state.refresh_entities(spark, root, AS_OF, out=str(tmp_path / "b")).collect())
    assert a == b and len(a) == 9


def test_change_rows_turn_the_replica_into_the_mirror(spark):
    seed = Seed(spark)
    mirror = ops_mirror(current_incidents(seed.logs()["incident_log"], AS_OF))
    stale = spark.createDataFrame(
        [("INC-31", "OPEN", None, None, seed.incidents[0][12], "dlt_pipeline"),
         ("INC-33", "dispatched", "T-5", None, seed.incidents[2][12], "dlt_pipeline"),
         ("INC-GONE", "CLOSED", None, "x", seed.incidents[1][12], "someone")],
        OPS_MIRROR,
    )
    changes = replica.replica_changes(mirror, stale)
    kinds = {r.incident_id: r.change for r in changes.collect()}
    assert kinds["INC-GONE"] == "delete" and kinds["INC-33"] == "update" and "INC-31" not in kinds
    assert kinds["INC-36"] == "insert"
    applied = sorted((tuple(r) for r in replica.apply_changes(stale, changes).collect()), key=_key)
    assert applied == sorted((tuple(r) for r in mirror.collect()), key=_key)


def test_seeding_twice_adds_nothing(spark, tmp_path):
    root = Seed(spark).write(str(tmp_path / "in"))
    once = writeback.seed_ops_store(spark, root, AS_OF, out=str(tmp_path / "s1"))
    assert once.count() == 6
    mirror = ops_mirror(current_incidents(Seed(spark).logs()["incident_log"], AS_OF))
    again = insert_missing(once, mirror, ["incident_id"])
    assert sorted(map(tuple, again.collect()), key=_key) == sorted(map(tuple, once.collect()), key=_key)


def test_reports_read_stored_state_when_given(spark, tmp_path):
    root = Seed(spark).write(str(tmp_path / "in"))
    out = str(tmp_path / "state")
    state.refresh_entities(spark, root, AS_OF, out=out)
    from_logs = sorted(tuple(r) for r in reports.dispatch_board(spark, root, AS_OF).collect())
    spark.conf.set("servicegrid.stateDir", out)
    try:
        from_state = sorted(tuple(r) for r in reports.dispatch_board(spark, root, AS_OF).collect())
        summary = tuple(reports.executive_summary(spark, root, AS_OF).first())
    finally:
        spark.conf.unset("servicegrid.stateDir")
    assert from_state == from_logs
    assert summary == (4, 1, 2, 3)


def test_command_line_lists_every_job(capsys):
    assert main(["list"]) == 0
    listed = {line.split()[0] for line in capsys.readouterr().out.splitlines() if line.strip()}
    assert listed == set(available_jobs())
    assert {"dispatch_board", "refresh_entities", "search_incidents", "approve_dispatch"} <= listed


def test_change_batch_reports_kpi_deltas_and_refreshes_the_board(spark, tmp_path):
    seed = Seed(spark)
    root = seed.write(str(tmp_path / "landing"))
    seed.add_incident("INC-40", "ACC-11", "HARBOR", "P1", "OPEN", "2026-06-05 11:00:00")
    batch = {"incident": spark.createDataFrame([seed.incidents[-1]], INCIDENT_LOG)}
    out = str(tmp_path / "state")
    rows = {r.metric: (r.before, r.after, r.delta) for r in
            pipeline.change_batch_refresh(spark, root, batch, out, AS_OF).collect()}
    assert rows == {
        "total_open_incidents": (4, 5, 1),
        "open_p1_incidents": (1, 2, 1),
        "orders_in_provisioning": (2, 2, 0),
        "available_technicians": (3, 3, 0),
    }
    board = spark.read.parquet(f"{out}/dispatch_board")
    full = reports.dispatch_board(spark, root, AS_OF)
    assert sorted(map(tuple, board.collect()), key=_key) == sorted(map(tuple, full.collect()), key=_key)
    assert spark.read.parquet(f"{root}/incident_log.parquet").count() == 8


def test_incremental_board_refresh_equals_full_rebuild(spark):
    seed = Seed(spark)
    before = current(seed)
    stored = board_plans.dispatch_board(
        before["incidents"], before["accounts"], before["technicians"], before["assignments"]
    )
    seed.links.append(("INC-32", "T-1", "PROPOSED", seed.incidents[0][12], "agent"))
    seed.technicians.append(("T-5", "Mira Lund", "SUMMIT", "OFF_DUTY", "L1",
                             None, seed.incidents[0][13], 999))
    after = current(seed)
    changed = {
        "incidents": spark.createDataFrame([], "incident_id string"),
        "accounts": spark.createDataFrame([], "account_id string"),
        "technicians": spark.createDataFrame([("T-5",)], "technician_id string"),
        "assignments": spark.createDataFrame([("INC-32",)], "incident_id string"),
    }
    refreshed = board_plans.incremental_refresh(stored, before, after, changed)
    full = board_plans.dispatch_board(
        after["incidents"], after["accounts"], after["technicians"], after["assignments"]
    )
    assert sorted(map(tuple, refreshed.collect()), key=_key) == sorted(map(tuple, full.collect()), key=_key)
    statuses = {r.incident_id: r.technician_status for r in refreshed.collect() if r.technician_id == "T-5"}
    assert statuses == {"INC-33": "OFF_DUTY"}


def test_audit_log_only_grows(spark, tmp_path):
    """Approvals and tool calls share one log; running either again adds nothing."""
    root = Seed(spark).write(str(tmp_path / "in"))
    at = Seed(spark).incidents[0][12]
    asks = [(5, "INC-32", "T-1", None, None, at), (6, "INC-32", "T-4", None, None, at)]
    calls = [(9, "incident_triage", "search_incidents", None, "market=HARBOR", None, at)] * 2
    spark.createDataFrame(asks, DISPATCH_REQUESTS).write.mode("overwrite").parquet(f"{root}/dispatch_requests.parquet")
    spark.createDataFrame(calls, TOOL_CALLS).write.parquet(f"{root}/tool_calls.parquet")
    out = str(tmp_path / "log")
    sizes = [writeback.append_audit(spark, root, AS_OF, out=out).count() for _ in range(2)]
    for _ in range(2):
        writeback.approve_dispatch(spark, root, AS_OF, out=out)
        sizes.append(spark.read.parquet(f"{out}/agent_audit_log").count())
    assert sizes == [1, 1, 3, 3]


def test_proposals_are_logged_once(spark, tmp_path):
    root = Seed(spark).write(str(tmp_path / "in"))
    at = Seed(spark).incidents[0][12]
    asks = [(5, "INC-32", "T-1", None, None, at), (6, "INC-32", "T-4", None, None, at)]
    stored = [("a-1", 5, "incident_triage", "assign_technician", "u", "approve INC-32 -> T-1", None, at)]
    spark.createDataFrame(asks, DISPATCH_REQUESTS).write.mode("overwrite").parquet(f"{root}/dispatch_requests.parquet")
    spark.createDataFrame(stored, AUDIT_LOG).write.parquet(f"{root}/audit_log.parquet")
    for _ in range(2):
        log = writeback.propose_dispatch_audit(spark, root, AS_OF, out=str(tmp_path / "log")).collect()
        assert sorted(r.query_text for r in log) == ["PROPOSED incident_id=INC-32, technician_id=T-1", "approve INC-32 -> T-1"]


def test_table_counts_include_empty_tables(spark, tmp_path):
    root = Seed(spark).write(str(tmp_path / "in"))
    counts = {r.table_name: r.row_count for r in reports.table_counts(spark, root, AS_OF).collect()}
    assert counts == {"service_incident": 6, "ops_replica": 0}


def test_later_jobs_see_stored_edits(spark, tmp_path):
    root = Seed(spark).write(str(tmp_path / "in"))
    edited = reports.list_board(spark, root, AS_OF).first()["incident_id"]
    # An edit made up for this test.
    edit = (1, edited, "RESOLVED", None, None, datetime(2026, 6, 5, 11))
    spark.createDataFrame([edit], STATUS_EDITS).write.mode("overwrite").parquet(f"{root}/status_edits.parquet")

    def open_incidents() -> tuple[int, int]:
        """Open incidents by the KPI view, which reads the mirror, and by the live list."""
        return reports.executive_summary(spark, root, AS_OF).first()[0], state.effective_incidents(
            spark, root, AS_OF
        ).where(F.col("status").isin(*OPEN_STATUSES)).count()

    kpi, live = open_incidents()
    console, agent = str(tmp_path / "console"), str(tmp_path / "agent")
    writeback.upsert_overlay(spark, root, AS_OF, out=console)
    try:
        spark.conf.set("servicegrid.stateDir", console)
        assert open_incidents() == (kpi, live - 1)
        assert reports.list_board(spark, root, AS_OF).where(F.col("incident_id") == edited).isEmpty()
        writeback.update_status(spark, root, AS_OF, out=agent)
        spark.conf.set("servicegrid.stateDir", f"{agent},{console}")
        assert open_incidents() == (kpi - 1, live - 1)
        with pytest.raises(ValueError, match="new folder"):
            writeback.upsert_overlay(spark, root, AS_OF, out=console)
        with pytest.raises(ValueError, match="new folder"):
            state.refresh_entities(spark, root, AS_OF, out=f"{agent}/")
    finally:
        spark.conf.unset("servicegrid.stateDir")
