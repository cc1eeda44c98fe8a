"""Operator and agent writes as batch upserts: overlay, mirror, bridge and audit log.

Each function returns the next state of its table. Batches are reduced to one
change per key first (newest `request_id` wins) with a partial aggregate, so a
hot incident edited many times never lands in one task whole; replaying a batch
gives the same state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servicegrid.config import AGENT_AUTHOR, CONSOLE_AUTHOR
from servicegrid.functions.columns import nullif_empty
from servicegrid.operators.dedup import distinct_copies, first_by_key, latest_by_key
from servicegrid.operators.upsert import insert_missing, pad_to, replace_by_key
from servicegrid.schemas import ASSIGNMENTS, AUDIT_LOG, OPS_MIRROR, WRITEBACK

PROPOSAL_SUMMARY_CHARS = 500
DISPATCHED_NOTE = "Agent dispatch approved — %s assigned"


def _latest_request(edits: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the change with the greatest request id (ids are unique within a batch)."""
    return latest_by_key(edits, keys, ["request_id"], unique_order=True)


def upsert_overlay(writeback: DataFrame, edits: DataFrame) -> DataFrame:
    """Insert or replace each edited incident's overlay row.

    Per incident the edit with the greatest `request_id` counts. Status is
    upper-cased as given (no trim, no domain check); notes are taken as given,
    so NULL erases stored notes; the author defaults to the console.
    """
    last = _latest_request(
        edits.select("request_id", "incident_id", "status", "ops_notes", "user_id", "requested_at"),
        ["incident_id"],
    )
    rows = last.select(
        "incident_id",
        F.upper("status").alias("status"),
        "ops_notes",
        F.col("requested_at").alias("updated_at"),
        F.coalesce(F.col("user_id"), F.lit(CONSOLE_AUTHOR)).alias("updated_by"),
    )
    return replace_by_key(writeback.select(*WRITEBACK.fieldNames()), rows, ["incident_id"])


def update_status(mirror: DataFrame, edits: DataFrame) -> DataFrame:
    """The agent's status writer on the ops mirror.

    Status, time and author come from the incident's latest edit; notes change
    only when some edit brings non-empty notes (the latest such edit wins), and an
    incident missing from the mirror is inserted only then.
    """
    e = edits.select("request_id", "incident_id", "status", "ops_notes", "requested_at")
    last = _latest_request(e, ["incident_id"]).select(
        "incident_id", F.col("status").alias("_l_status"), F.col("requested_at").alias("_l_at")
    )
    noted = _latest_request(
        e.where(nullif_empty("ops_notes").isNotNull()), ["incident_id"]
    ).select("incident_id", F.col("ops_notes").alias("_n_notes"))
    change = last.join(noted, "incident_id", "left")
    m = mirror.select(*OPS_MIRROR.fieldNames()).withColumn("_in_target", F.lit(True))
    j = m.join(change, "incident_id", "full_outer")
    has_edit = F.col("_l_at").isNotNull()
    in_target = F.coalesce(F.col("_in_target"), F.lit(False))
    out = j.where(in_target | F.col("_n_notes").isNotNull()).select(
        "incident_id",
        F.when(has_edit, F.col("_l_status")).otherwise(F.col("status")).alias("status"),
        F.when(in_target, F.col("assigned_technician_id")).alias("assigned_technician_id"),
        F.coalesce(F.col("_n_notes"), F.col("ops_notes")).alias("ops_notes"),
        F.when(has_edit, F.col("_l_at")).otherwise(F.col("updated_at")).alias("updated_at"),
        F.when(has_edit, F.lit(AGENT_AUTHOR)).otherwise(F.col("updated_by")).alias("updated_by"),
    )
    return out


def propose_assignments(bridge: DataFrame, requests: DataFrame) -> DataFrame:
    """Add a PROPOSED link for each requested pair the bridge lacks (any status counts).

    The pair's earliest request supplies time and author. No existence or market
    check is made; replaying the batch adds nothing.
    """
    req = distinct_copies(requests, ["request_id"])
    first = first_by_key(
        req.select("incident_id", "technician_id", "request_id", "requested_at", "user_id"),
        ["incident_id", "technician_id"],
        ["request_id"],
        unique_order=True,
    )
    rows = first.select(
        "incident_id",
        "technician_id",
        F.lit("PROPOSED").alias("assignment_status"),
        F.col("requested_at").alias("assigned_at"),
        F.coalesce(F.col("user_id"), F.lit(AGENT_AUTHOR)).alias("assigned_by"),
    )
    return insert_missing(bridge.select(*ASSIGNMENTS.fieldNames()), rows, ["incident_id", "technician_id"])


def confirmed_links(approvals: DataFrame) -> DataFrame:
    """One CONFIRMED link per approved pair, from the pair's latest approval."""
    req = distinct_copies(approvals, ["request_id"])
    last = _latest_request(
        req.select("incident_id", "technician_id", "request_id", "requested_at", "user_id"),
        ["incident_id", "technician_id"],
    )
    return last.select(
        "incident_id",
        "technician_id",
        F.lit("CONFIRMED").alias("assignment_status"),
        F.col("requested_at").alias("assigned_at"),
        F.coalesce(F.col("user_id"), F.lit(CONSOLE_AUTHOR)).alias("assigned_by"),
    )


def confirm_assignments(bridge: DataFrame, approvals: DataFrame) -> DataFrame:
    """Replace all bridge rows of each approved pair by one CONFIRMED row, from any status."""
    return replace_by_key(
        bridge.select(*ASSIGNMENTS.fieldNames()),
        confirmed_links(approvals),
        ["incident_id", "technician_id"],
    )


def audit_rows(calls: DataFrame) -> DataFrame:
    """Audit log rows for tool calls: one per (request_id, tool_name), with a fixed id.

    The id is a SHA-256 of the request id and tool name, so a retried call gets
    the same id. Proposal summaries are cut to 500 characters (code points).
    """
    calls = distinct_copies(calls, ["request_id", "tool_name"])
    summary = F.when(
        F.col("tool_name") == "propose_dispatch",
        F.substring("result_summary", 1, PROPOSAL_SUMMARY_CHARS),
    ).otherwise(F.col("result_summary"))
    return calls.select(
        F.sha2(F.concat_ws("|", F.col("request_id").cast("string"), F.col("tool_name")), 256).alias(
            "audit_id"
        ),
        "request_id",
        "agent_name",
        "tool_name",
        "user_id",
        "query_text",
        summary.alias("result_summary"),
        F.col("called_at").alias("created_at"),
    ).to(AUDIT_LOG)


def append_audit(audit: DataFrame, calls: DataFrame, same: tuple[str, ...] = ("audit_id",)) -> DataFrame:
    """The rows to append: audit rows that the log does not hold yet, as told by the columns in `same`."""
    fresh = audit_rows(calls)
    return fresh.join(audit.select(*same), list(same), "left_anti").select(*AUDIT_LOG.fieldNames())


def proposal_audit(audit: DataFrame, validated: DataFrame) -> DataFrame:
    """Audit rows of valid proposals that the log does not hold: one request, tool and query text each."""
    query = F.format_string("PROPOSED incident_id=%s, technician_id=%s", "incident_id", "technician_id")
    keys = ["request_id", "tool_name", "query_text"]
    rows = validated.where("valid").select(
        "request_id",
        F.lit(AGENT_AUTHOR).alias("agent_name"),
        F.lit("assign_technician").alias("tool_name"),
        F.coalesce("user_id", F.lit(CONSOLE_AUTHOR)).alias("user_id"),
        query.alias("query_text"),
        F.substring("reasoning", 1, PROPOSAL_SUMMARY_CHARS).alias("result_summary"),
        F.col("requested_at").alias("created_at"),
    )
    fresh = rows.join(audit.select(*keys), keys, "left_anti")
    named = fresh.withColumn("audit_id", F.sha2(F.concat_ws("|", *[F.col(k).cast("string") for k in keys]), 256))
    return named.select(*AUDIT_LOG.fieldNames())


def approval_calls(approved: DataFrame) -> DataFrame:
    """The two tool calls an approval makes: link the technician, set the status."""
    tools = F.array(F.lit("assign_technician"), F.lit("update_incident_status"))
    links = F.col("tool_name") == "assign_technician"
    return approved.select(
        "request_id",
        F.lit(AGENT_AUTHOR).alias("agent_name"),
        F.explode(tools).alias("tool_name"),
        "user_id",
        "reasoning", "incident_id", "technician_id",
        F.col("requested_at").alias("called_at"),
    ).select(
        "request_id", "agent_name", "tool_name", "user_id",
        F.when(links, F.format_string("incident_id=%s, technician_id=%s", "incident_id", "technician_id"))
        .otherwise(F.format_string("incident_id=%s, status=DISPATCHED", "incident_id"))
        .alias("query_text"),
        F.when(links, F.col("reasoning"))
        .otherwise(F.format_string("status DISPATCHED for %s", "incident_id"))
        .alias("result_summary"),
        "called_at",
    )


def dispatch_overlay_edits(approved: DataFrame) -> DataFrame:
    """Overlay edits of approved requests: DISPATCHED, with a default note naming the technician."""
    note = F.coalesce(
        nullif_empty("ops_notes"), F.format_string(DISPATCHED_NOTE, F.col("technician_id"))
    )
    return approved.select(
        "request_id", "incident_id", F.lit("DISPATCHED").alias("status"), note.alias("ops_notes"),
        "user_id", "requested_at",
    )


def approval_outcomes(validated: DataFrame) -> DataFrame:
    """Per request: approved or rejected, with the error and the resulting statuses."""
    ok = F.col("valid")
    return validated.select(
        "request_id",
        "incident_id",
        "technician_id",
        F.when(ok, F.lit("approved")).otherwise(F.lit("rejected")).alias("outcome"),
        "error",
        F.when(ok, F.lit("CONFIRMED")).alias("assignment_status"),
        F.when(ok, F.lit("DISPATCHED")).alias("incident_status"),
    )


def merge_snapshot(base: DataFrame, updates: DataFrame, key: str = "incident_id") -> DataFrame:
    """Merge partial rows into a snapshot by key; the newest row wins whole.

    Missing columns of `updates` are padded with typed NULLs, so a winning partial
    row blanks them. On equal `updated_at` an update beats the base row and a
    greater `request_id` beats a smaller one.
    """
    b = base.withColumn("_is_update", F.lit(0)).withColumn("_request", F.lit(None).cast("long"))
    u = pad_to(
        updates.withColumn("_is_update", F.lit(1)).withColumnRenamed("request_id", "_request"),
        b,
    )
    both = b.unionByName(u)
    latest = latest_by_key(both, [key], ["updated_at", "_is_update", "_request"], unique_order=True)
    return latest.select(*base.columns)


def approve_dispatch(
    validated: DataFrame,
    bridge: DataFrame,
    writeback: DataFrame,
    audit: DataFrame,
) -> dict[str, DataFrame]:
    """Apply a validated approval batch to the bridge, the overlay and the audit log.

    Valid requests confirm their link, set the incident DISPATCHED in the
    overlay (the request's notes, else a default note naming the technician)
    and append two audit rows with ids fixed by request and tool; rejected
    requests write nothing. Every output derives from `validated` alone, which
    the caller stores once, so rerunning after a partial failure rewrites the
    same states and adds no duplicate. Returns the next `bridge`, `writeback`
    and `audit` (rows to append) plus the per-request `outcomes`.
    """
    approved = validated.where(F.col("valid"))
    return {
        "bridge": confirm_assignments(bridge, approved),
        "writeback": upsert_overlay(writeback, dispatch_overlay_edits(approved)),
        # Approvals logged by other writers have other ids, but the same request, tool and text.
        "audit": append_audit(audit, approval_calls(approved), ("request_id", "tool_name", "query_text")),
        "outcomes": approval_outcomes(validated),
        "approved_incidents": approved.select("incident_id").distinct(),
    }
