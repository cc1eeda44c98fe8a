"""The dispatch board: incidents with their account, status and active assignments.

The board is not one row per incident: each active link adds a row, an incident
with no account is absent, and the technician shown comes from the link, never
from the incident's own `assigned_technician_id`.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servicegrid.config import ACTIVE_ASSIGNMENT_STATUSES, OPEN_STATUSES
from servicegrid.functions.columns import is_in, priority_order, severity_rank
from servicegrid.operators.joins import left_join_fanout
from servicegrid.operators.ranking import ranked, top_k
from servicegrid.plans.state import read_overlay
from servicegrid.schemas import DISPATCH_BOARD, WRITEBACK

BOARD_COLUMNS = DISPATCH_BOARD.fieldNames()


def active_links(assignments: DataFrame) -> DataFrame:
    """Links whose status is exactly PROPOSED or CONFIRMED; repeated pairs stay repeated."""
    return assignments.where(is_in("assignment_status", ACTIVE_ASSIGNMENT_STATUSES)).select(
        "incident_id", "technician_id", "assignment_status", "assigned_at"
    )


def dispatch_board(
    incidents: DataFrame,
    accounts: DataFrame,
    technicians: DataFrame,
    assignments: DataFrame,
    mirror: DataFrame | None = None,
) -> DataFrame:
    """Build the board from current tables.

    Status and notes are the mirror's, else the incident's. Without `mirror`, the
    mirror is the ops projection of `incidents`, whose values are the incident's
    own, so no join is needed.
    """
    inc = incidents
    if mirror is not None:
        mr = read_overlay(mirror.select(*WRITEBACK.fieldNames())).select(
            "incident_id", F.col("status").alias("_m_status"), F.col("ops_notes").alias("_m_notes")
        )
        inc = (
            inc.join(mr, "incident_id", "left")
            .withColumn("status", F.coalesce("_m_status", "status"))
            .withColumn("ops_notes", F.coalesce("_m_notes", "ops_notes"))
        )
    inc = inc.select(
        "incident_id", "customer_account_id", "title", "severity",
        F.col("status").alias("incident_status"), "market", "service_type", "opened_at",
        "ops_notes",
    )
    acc = accounts.select(
        F.col("account_id").alias("customer_account_id"),
        "account_name",
        F.col("tier").alias("account_tier"),
    )
    # The incident side is streamed, so a large account's many incidents can be
    # split across tasks by adaptive execution.
    with_account = inc.join(acc, "customer_account_id", "inner").drop("customer_account_id")

    tech = technicians.select(
        F.col("technician_id").alias("_link_technician"),
        "technician_id",
        "technician_name",
        F.col("status").alias("technician_status"),
    )
    active = active_links(assignments)
    links = (
        active.withColumnRenamed("technician_id", "_link_technician")
        .join(tech, "_link_technician", "left")
        .select(
            "incident_id", "technician_id", "technician_name", "technician_status",
            "assignment_status", "assigned_at",
        )
    )
    return left_join_fanout(
        with_account, links, ["incident_id"], many_keys=active.select("incident_id")
    ).select(*BOARD_COLUMNS)


def board_for(
    incident_ids: DataFrame,
    incidents: DataFrame,
    accounts: DataFrame,
    technicians: DataFrame,
    assignments: DataFrame,
    mirror: DataFrame | None = None,
) -> DataFrame:
    """The board rows of the given incidents only, built from current tables."""
    ids = incident_ids.select("incident_id").distinct()
    inc = incidents.join(ids, "incident_id", "left_semi")
    links = assignments.join(ids, "incident_id", "left_semi")
    return dispatch_board(inc, accounts, technicians, links, mirror)


def affected_incidents(
    changed_incidents: DataFrame,
    changed_accounts: DataFrame,
    changed_technicians: DataFrame,
    changed_links: DataFrame,
    incidents: Sequence[DataFrame],
    links: Sequence[DataFrame],
) -> DataFrame:
    """Incidents whose board rows may differ after a change.

    `changed_*` hold the changed keys (`incident_id`, `account_id`,
    `technician_id`, and the `incident_id` of changed links). `incidents` and
    `links` are the states before and after; an incident is affected if, in
    either state, it belongs to a changed account or is linked to a changed
    technician.
    """
    parts = [
        changed_incidents.select("incident_id"),
        changed_links.select("incident_id"),
    ]
    acc = changed_accounts.select(F.col("account_id").alias("customer_account_id")).distinct()
    for state in incidents:
        parts.append(state.join(acc, "customer_account_id", "left_semi").select("incident_id"))
    tech = changed_technicians.select("technician_id").distinct()
    for state in links:
        parts.append(state.join(tech, "technician_id", "left_semi").select("incident_id"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def refresh_board(stored: DataFrame, affected: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Replace all stored rows of the affected incidents with their rebuilt rows."""
    ids = affected.select("incident_id").distinct()
    kept = stored.join(ids, "incident_id", "left_anti").select(*BOARD_COLUMNS)
    return kept.unionByName(rebuilt.select(*BOARD_COLUMNS))


def parse_statuses(statuses: str | Sequence[str] | None) -> list[str]:
    """Status filter of the console: comma list, trimmed, upper-cased, `[A-Z_]+` only."""
    if statuses is None:
        return list(OPEN_STATUSES)
    items = statuses.split(",") if isinstance(statuses, str) else list(statuses)
    cleaned = [s.strip(" ").upper() for s in items if s is not None]
    return [s for s in cleaned if re.fullmatch(r"[A-Z_]+", s)]


def live_board(board: DataFrame, writeback: DataFrame) -> DataFrame:
    """Board rows with status and notes from the operator writeback when it has them."""
    wb = read_overlay(writeback).select(
        "incident_id", F.col("status").alias("_w_status"), F.col("ops_notes").alias("_w_notes")
    )
    return (
        board.join(wb, "incident_id", "left")
        .withColumn("incident_status", F.coalesce("_w_status", "incident_status"))
        .withColumn("ops_notes", F.coalesce("_w_notes", "ops_notes"))
        .drop("_w_status", "_w_notes")
    )


def list_board(
    board: DataFrame,
    writeback: DataFrame,
    statuses: str | Sequence[str] | None = ",".join(OPEN_STATUSES),
    market: str | None = None,
    severity: str | None = None,
    limit: int = 100,
) -> DataFrame:
    """The console board: live status filtered first, then priority order, first `limit`."""
    wanted = parse_statuses(statuses)
    rows = live_board(board, writeback)
    rows = rows.where(is_in("incident_status", wanted)) if wanted else rows.where(F.lit(False))
    if market:
        rows = rows.where(F.col("market") == market.upper())
    if severity:
        rows = rows.where(F.col("severity") == severity.upper())
    order = priority_order(F.col("incident_id").asc(), F.col("technician_name").asc_nulls_first())
    return top_k(rows, order, limit).select(
        "rank", "incident_id", "title", "severity", "incident_status", "ops_notes", "market",
        "service_type", "opened_at", "account_name", "technician_name",
    )


def open_board(board: DataFrame, order: str = "priority", limit: int | None = 50) -> DataFrame:
    """Open rows of the stored board at mirror status, in a report order.

    `priority`: urgency, oldest first; `newest`: most recently opened first;
    `severity`: urgency only. Ties go to the incident id, then the technician
    id (NULL first).
    """
    rows = board.where(is_in("incident_status", OPEN_STATUSES))
    # Repeated links of one pair tie on the stated keys; the link's own time and
    # status make the order total.
    tail = [
        F.col("incident_id").asc(),
        F.col("technician_id").asc_nulls_first(),
        F.col("assigned_at").asc_nulls_first(),
        F.col("assignment_status").asc_nulls_first(),
    ]
    if order == "priority":
        spec = priority_order(*tail)
    elif order == "newest":
        spec = [F.col("opened_at").desc_nulls_last(), *tail]
    elif order == "severity":
        spec = [severity_rank("severity").asc(), *tail]
    else:
        raise ValueError(f"unknown board order {order!r}")
    if limit is None:
        return ranked(rows, spec).select("rank", *BOARD_COLUMNS)
    return top_k(rows, spec, limit).select("rank", *BOARD_COLUMNS)


def incremental_refresh(
    stored: DataFrame,
    before: dict[str, DataFrame],
    after: dict[str, DataFrame],
    changed: dict[str, DataFrame],
) -> DataFrame:
    """The stored board updated for a set of source changes; equals a full rebuild.

    `before` and `after` hold `incidents` and `assignments` of the two states
    (the incidents' account and the links decide who is affected); `after` also
    holds current `accounts` and `technicians`. `changed` holds the changed keys:
    `incidents` (incident_id), `accounts` (account_id), `technicians`
    (technician_id) and `assignments` (incident_id of changed links).
    """
    affected = affected_incidents(
        changed["incidents"],
        changed["accounts"],
        changed["technicians"],
        changed["assignments"],
        [before["incidents"], after["incidents"]],
        [before["assignments"], after["assignments"]],
    )
    rebuilt = board_for(
        affected, after["incidents"], after["accounts"], after["technicians"], after["assignments"]
    )
    return refresh_board(stored, affected, rebuilt)
