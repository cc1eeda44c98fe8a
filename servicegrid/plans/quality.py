"""The pipeline's expectations and the cutover checks of the serving copy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servicegrid.config import PIPELINE_AUTHOR
from servicegrid.operators.checks import expectation_counts, null_counts, orphan_rate, repeated_keys
from servicegrid.plans.state import read_overlay

# The nine named rules of the refresh, as SQL predicates over each current table.
EXPECTATIONS = {
    "customer_account": {
        "valid_account_id": "account_id IS NOT NULL",
        "valid_tier": "tier IN ('RESIDENTIAL', 'BUSINESS', 'ENTERPRISE')",
    },
    "service_incident": {
        "valid_incident_id": "incident_id IS NOT NULL",
        "valid_severity": "severity IN ('P1', 'P2', 'P3', 'P4')",
        "valid_status": "status IN ('OPEN', 'IN_PROGRESS', 'DISPATCHED', 'RESOLVED', 'CLOSED')",
    },
    "service_order": {
        "valid_order_id": "order_id IS NOT NULL",
        "valid_order_status": "status IN ('PENDING', 'PROVISIONING', 'ACTIVE', 'CANCELLED')",
    },
    "field_technician": {
        "valid_technician_id": "technician_id IS NOT NULL",
        "valid_tech_status": "status IN ('AVAILABLE', 'DISPATCHED', 'OFF_DUTY')",
    },
}

# Columns the entity tables declare NOT NULL.
REQUIRED_COLUMNS = {
    "customer_account": ["account_id", "account_name", "market", "tier", "updated_at"],
    "service_incident": [
        "incident_id", "customer_account_id", "market", "severity", "status", "title",
        "opened_at", "updated_at",
    ],
    "service_order": [
        "order_id", "customer_account_id", "service_type", "status", "market", "updated_at",
    ],
    "field_technician": [
        "technician_id", "technician_name", "market", "status", "skill_level", "updated_at",
    ],
}


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def expectation_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Passed and failed counts of every rule, one row per table and rule."""
    return _union_all(
        [expectation_counts(tables[name], name, rules) for name, rules in EXPECTATIONS.items()]
    )


def required_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL counts of every NOT NULL column (an empty string is not NULL)."""
    return _union_all(
        [null_counts(tables[name], name, cols) for name, cols in REQUIRED_COLUMNS.items()]
    )


def pk_uniqueness(tables: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """Repeated key values of each named table and key."""
    return _union_all([repeated_keys(df, name, keys) for name, (df, keys) in tables.items()])


def fk_orphan_rates(
    incidents: DataFrame,
    accounts: DataFrame,
    orders: DataFrame,
    technicians: DataFrame,
    bridge: DataFrame,
    replica: DataFrame,
    max_pct: float = 0.01,
) -> DataFrame:
    """Orphan share of the five declared foreign keys."""
    rels = [
        (incidents, "customer_account_id", accounts, "account_id",
         "service_incident.customer_account_id -> customer_account.account_id"),
        (orders, "customer_account_id", accounts, "account_id",
         "service_order.customer_account_id -> customer_account.account_id"),
        (bridge, "incident_id", incidents, "incident_id",
         "bridge.incident_id -> service_incident.incident_id"),
        (bridge, "technician_id", technicians, "technician_id",
         "bridge.technician_id -> field_technician.technician_id"),
        (replica, "incident_id", incidents, "incident_id",
         "ops_replica.incident_id -> service_incident.incident_id"),
    ]
    return _union_all([orphan_rate(c, ck, p, pk, name, max_pct) for c, ck, p, pk, name in rels])


def writeback_roundtrip(replica: DataFrame, writeback: DataFrame) -> DataFrame:
    """Has every operator edit in the serving copy reached the writeback table, and when?

    Edits are replica rows not written by the pipeline. An edit has arrived when
    the writeback row of its incident carries equal status and notes (NULLs
    equal); the lag is whole seconds from the edit to that row, negative when
    the writeback is older.
    """
    edits = replica.where(
        F.col("updated_by").isNull() | (F.col("updated_by") != PIPELINE_AUTHOR)
    ).select("incident_id", "status", "ops_notes", "updated_at")
    wb = read_overlay(writeback).select(
        "incident_id",
        F.col("status").alias("_w_status"),
        F.col("ops_notes").alias("_w_notes"),
        F.col("updated_at").alias("_w_at"),
    )
    j = edits.join(wb, "incident_id", "left")
    reached = (
        F.col("_w_at").isNotNull()
        & F.col("status").eqNullSafe(F.col("_w_status"))
        & F.col("ops_notes").eqNullSafe(F.col("_w_notes"))
    )
    return j.select(
        "incident_id",
        reached.alias("reached"),
        F.timestamp_diff("SECOND", F.col("updated_at"), F.col("_w_at")).cast("long").alias(
            "lag_seconds"
        ),
    )
