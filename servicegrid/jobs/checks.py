"""Jobs for data checks and cutover checks of the serving copy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from servicegrid.jobs.tables import ServiceTables
from servicegrid.operators.checks import row_count_parity as parity
from servicegrid.plans import quality


def pk_uniqueness(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Repeated keys in the bridge, the overlays and the current entity tables."""
    t = ServiceTables(spark, root, as_of)
    return quality.pk_uniqueness(
        {
            "bridge_incident_technician": (t.assignments, ["incident_id", "technician_id"]),
            "service_incident_ops_writeback": (t.writeback, ["incident_id"]),
            "ops_replica": (t.replica, ["incident_id"]),
            "customer_account": (t.accounts, ["account_id"]),
            "service_incident": (t.incidents, ["incident_id"]),
            "service_order": (t.orders, ["order_id"]),
            "field_technician": (t.technicians, ["technician_id"]),
        }
    )


def fk_orphan_rate(
    spark: SparkSession, root: str, as_of: str | None = None, max_pct: float = 0.01
) -> DataFrame:
    """Share of non-NULL foreign keys naming no parent, for the five declared relationships."""
    t = ServiceTables(spark, root, as_of)
    return quality.fk_orphan_rates(
        t.incidents, t.accounts, t.orders, t.technicians, t.assignments, t.replica, max_pct
    )


def row_count_parity(
    spark: SparkSession, root: str, as_of: str | None = None, tolerance_pct: float = 0.1
) -> DataFrame:
    """Cutover check: the serving copy holds as many incidents as the current table, within a
    tolerance.
    """
    t = ServiceTables(spark, root, as_of)
    return parity(t.incidents, t.replica, tolerance_pct)


def writeback_roundtrip(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Cutover check: has every operator edit in the serving copy reached the writeback
    table, and how late?
    """
    t = ServiceTables(spark, root, as_of)
    return quality.writeback_roundtrip(t.replica, t.writeback)
