"""Jobs that apply request batches: overlay edits, status writes, links, audit, sync.

Each reads the current table and the batch, writes the next state to a new
folder (never over its own input) and returns a scan of what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from servicegrid.jobs.tables import ServiceTables, out_dir
from servicegrid.operators.upsert import insert_missing
from servicegrid.plans import board as board_plans
from servicegrid.plans import replica as replica_plans
from servicegrid.plans import metrics, reports, triage
from servicegrid.plans import state as state_plans
from servicegrid.plans import writeback as wb_plans
from servicegrid.schemas import AUDIT_LOG
from servicegrid.sources.landing import read_or_empty, write_snapshot, write_snapshots


def upsert_overlay(
    spark: SparkSession, root: str, as_of: str | None = None, out: str | None = None
) -> DataFrame:
    """Apply the status edit batch to the operator writeback overlay."""
    t = ServiceTables(spark, root, as_of)
    nxt = wb_plans.upsert_overlay(t.writeback, t.status_edits)
    return write_snapshot(nxt, f"{out_dir(spark, 'overlay', out)}/service_incident_ops_writeback")


def update_status(
    spark: SparkSession, root: str, as_of: str | None = None, out: str | None = None
) -> DataFrame:
    """Apply the status edit batch to the ops mirror the way the agent does."""
    t = ServiceTables(spark, root, as_of)
    nxt = wb_plans.update_status(t.mirror, t.status_edits)
    return write_snapshot(nxt, f"{out_dir(spark, 'mirror', out)}/service_incident_ops")


def propose_assignments(
    spark: SparkSession, root: str, as_of: str | None = None, out: str | None = None
) -> DataFrame:
    """Add a PROPOSED link for each requested pair the bridge lacks; store and return the
    bridge.
    """
    t = ServiceTables(spark, root, as_of)
    nxt = wb_plans.propose_assignments(t.assignments, t.dispatch_requests)
    return write_snapshot(nxt, f"{out_dir(spark, 'propose', out)}/bridge_incident_technician")


def confirm_assignments(
    spark: SparkSession, root: str, as_of: str | None = None, out: str | None = None
) -> DataFrame:
    """Upsert each requested pair as one CONFIRMED link; store and return the bridge."""
    t = ServiceTables(spark, root, as_of)
    nxt = wb_plans.confirm_assignments(t.assignments, t.dispatch_requests)
    return write_snapshot(nxt, f"{out_dir(spark, 'confirm', out)}/bridge_incident_technician")


def append_audit(
    spark: SparkSession, root: str, as_of: str | None = None, out: str | None = None
) -> DataFrame:
    """Append the tool calls that the audit log under `out` does not hold yet; returns the log."""
    t = ServiceTables(spark, root, as_of)
    path = f"{out_dir(spark, 'audit', out)}/agent_audit_log"
    logged = read_or_empty(spark, path, AUDIT_LOG)
    wb_plans.append_audit(logged, t.tool_calls).write.mode("append").parquet(path)
    return spark.read.schema(AUDIT_LOG).parquet(path)


def recent_audit(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """The newest audit rows of the triage agent, over the audited tool calls."""
    t = ServiceTables(spark, root, as_of)
    audit = wb_plans.audit_rows(t.tool_calls)
    return reports.recent_audit(audit)


def propose_dispatch_audit(
    spark: SparkSession, root: str, as_of: str | None = None, out: str | None = None
) -> DataFrame:
    """Log one audit row for every valid dispatch proposal and return the whole log.

    The log under `out` starts as the stored `audit_log`; only new rows are written after that.
    """
    t = ServiceTables(spark, root, as_of)
    path = f"{out_dir(spark, 'proposals', out)}/agent_audit_log"
    logged = read_or_empty(spark, path, AUDIT_LOG)
    if logged.isEmpty():
        logged = t.read("audit_log")
        logged.write.mode("append").parquet(path)
    validated = triage.validate_dispatch(t.dispatch_requests, t.effective, t.technicians)
    wb_plans.proposal_audit(logged, validated).write.mode("append").parquet(path)
    return spark.read.schema(AUDIT_LOG).parquet(path)


def _stored_incidents(t: ServiceTables, out: str) -> DataFrame:
    """Current incidents as a scan: reading stored state gives one; otherwise the rebuild is stored once."""
    return t.stored_incidents if t.stored_incidents is not None else write_snapshot(t.incidents, f"{out}/service_incident")


def _refresh_board(
    t: ServiceTables, out: str, incidents: DataFrame, bridge: DataFrame, mirror: DataFrame | None, affected: DataFrame
) -> DataFrame:
    """Store the next dispatch board: new rows for the affected incidents, the others as stored.

    Without a stored board the whole board is built, from the new tables.
    """
    if t.stored_board is None:
        board = board_plans.dispatch_board(incidents, t.accounts, t.technicians, bridge, mirror)
    else:
        rebuilt = board_plans.board_for(affected, incidents, t.accounts, t.technicians, bridge, mirror)
        board = board_plans.refresh_board(t.stored_board, affected, rebuilt)
    return write_snapshot(board, f"{out}/dispatch_board")


def approve_dispatch(
    spark: SparkSession, root: str, as_of: str | None = None, out: str | None = None
) -> DataFrame:
    """Validate and apply the dispatch batch; store every changed table; report outcomes.

    Current incidents are stored once and reused by validation and the board, so the log is
    deduplicated once. The validated batch is stored next, and the bridge, overlay, audit log
    and board are all derived from that stored copy, so a rerun writes the same states.
    """
    t = ServiceTables(spark, root, as_of)
    out = out_dir(spark, "approve", out)
    incidents = _stored_incidents(t, out)
    effective = state_plans.effective_incidents(incidents, t.writeback, t.stored_mirror)
    validated = write_snapshot(
        triage.validate_dispatch(t.dispatch_requests, effective, t.technicians),
        f"{out}/validated_requests",
    )
    audit_path = f"{out}/agent_audit_log"
    logged = read_or_empty(spark, audit_path, AUDIT_LOG)
    result = wb_plans.approve_dispatch(validated, t.assignments, t.writeback, logged)
    written = write_snapshots(
        {
            "bridge": (result["bridge"], f"{out}/bridge_incident_technician"),
            "writeback": (result["writeback"], f"{out}/service_incident_ops_writeback"),
        }
    )
    # The log is only ever appended to.
    result["audit"].write.mode("append").parquet(audit_path)
    _refresh_board(t, out, incidents, written["bridge"], t.stored_mirror, result["approved_incidents"])
    return result["outcomes"]


def apply_shift_writes(
    spark: SparkSession, root: str, as_of: str | None = None, out: str | None = None, previous: str | None = None
) -> DataFrame:
    """Apply a shift's status edits and dispatch approvals together; report open and assigned
    incidents per market before and after.

    The edits change the ops mirror; the approvals change the writeback, the bridge and the audit
    log; the board is refreshed for the incidents of both. All tables are written to one new
    folder, so naming it as the session's state makes them current together. The figures after are
    taken from what was written. `previous` names the state to start from, by default the
    session's; starting from this job's own output changes no figure.
    """
    t = ServiceTables(spark, root, as_of, state_dir=previous)
    out = out_dir(spark, "shift", out)
    if out in t.state_dirs:
        raise ValueError(f"{out} holds the state that this job reads; store the next state in a new folder")
    incidents = _stored_incidents(t, out)
    mirror = t.read("ops_mirror") if t.stored_mirror is None else t.stored_mirror
    effective = state_plans.effective_incidents(incidents, t.writeback, mirror)
    validated = write_snapshot(
        triage.validate_dispatch(t.dispatch_requests, effective, t.technicians), f"{out}/validated_requests"
    )
    audit = t.stored_audit if t.stored_audit is not None else t.read("audit_log")
    result = wb_plans.approve_dispatch(validated, t.assignments, t.writeback, audit)
    after = write_snapshots(
        {
            "mirror": (wb_plans.update_status(mirror, t.status_edits), f"{out}/service_incident_ops"),
            "writeback": (result["writeback"], f"{out}/service_incident_ops_writeback"),
            "assignments": (result["bridge"], f"{out}/bridge_incident_technician"),
            "audit": (audit.unionByName(result["audit"]), f"{out}/agent_audit_log"),
        }
    )
    affected = result["approved_incidents"].union(t.status_edits.select("incident_id")).distinct()
    _refresh_board(t, out, incidents, after["assignments"], after["mirror"], affected)
    figures = ("kpi_open", "live_open", "assigned")
    sides = {
        "before": metrics.open_and_assigned(incidents, mirror, t.writeback, t.assignments),
        "after": metrics.open_and_assigned(incidents, after["mirror"], after["writeback"], after["assignments"]),
    }
    names = [f"{figure}_{side}" for figure in figures for side in sides]
    rows = [
        df.select("market", *[(F.col(n.removesuffix(f"_{side}")) if n.endswith(side) else F.lit(0).cast("long")).alias(n) for n in names])
        for side, df in sides.items()
    ]
    return rows[0].union(rows[1]).groupBy("market").agg(*[F.sum(n).alias(n) for n in names])


def seed_ops_store(
    spark: SparkSession, root: str, as_of: str | None = None, out: str | None = None
) -> DataFrame:
    """Insert mirror rows for incidents the serving copy lacks; never touch its rows."""
    t = ServiceTables(spark, root, as_of)
    nxt = insert_missing(t.replica, t.mirror, ["incident_id"])
    return write_snapshot(nxt, f"{out_dir(spark, 'seed', out)}/ops_replica")


def sync_replica_snapshot(
    spark: SparkSession, root: str, as_of: str | None = None, out: str | None = None
) -> DataFrame:
    """Replace the serving copy with the current mirror, and copy the incidents too."""
    t = ServiceTables(spark, root, as_of)
    out = out_dir(spark, "sync", out)
    write_snapshot(t.incidents, f"{out}/service_incident")
    return write_snapshot(t.mirror, f"{out}/ops_replica")


def sync_replica_changes(
    spark: SparkSession, root: str, as_of: str | None = None, out: str | None = None
) -> DataFrame:
    """Stage the insert, update and delete rows that bring the serving copy up to date."""
    t = ServiceTables(spark, root, as_of)
    changes = replica_plans.replica_changes(t.mirror, t.replica)
    return write_snapshot(changes, f"{out_dir(spark, 'sync_changes', out)}/ops_replica_changes")
