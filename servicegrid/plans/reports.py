"""Console charts, dashboard tables and the fixed question-answer queries.

"Live" reports read `effective_incidents` (writeback, then mirror, then the
incident's own status); "mirror" reports read current incidents at mirror
status; reports derived from a KPI view take that view's DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servicegrid.config import AGENT_AUTHOR, OPEN_STATUSES
from servicegrid.functions.columns import (
    count_where,
    is_feed_incident,
    is_in,
    is_open,
    severity_rank,
)
from servicegrid.operators.ranking import ranked, top_k
from servicegrid.plans.metrics import at_mirror_status, headline_counts, window_start

SEVERITY_COLUMNS = ("P1", "P2", "P3", "P4")


# Live-status console figures.

def live_kpis(effective: DataFrame, orders: DataFrame, technicians: DataFrame) -> DataFrame:
    """Headline numbers at live status, plus feed incidents and the newest change time."""
    return headline_counts(effective, orders, technicians, with_feed=True)


def open_by_market(effective: DataFrame) -> DataFrame:
    """Open and open-P1 incidents per market."""
    return effective.where(is_open("status")).groupBy("market").agg(
        F.count(F.lit(1)).cast("long").alias("open_count"),
        count_where(F.col("severity") == "P1").alias("p1_count"),
    )


def open_by_severity(effective: DataFrame) -> DataFrame:
    """Open incidents per severity with its urgency rank."""
    counted = effective.where(is_open("status")).groupBy("severity").agg(
        F.count(F.lit(1)).cast("long").alias("incident_count")
    )
    return counted.select("severity", severity_rank("severity").alias("severity_rank"), "incident_count")


def recent_open_incidents(effective: DataFrame, limit: int = 10) -> DataFrame:
    """The newest opened open incidents."""
    rows = effective.where(is_open("status"))
    order = [F.col("opened_at").desc_nulls_last(), F.col("incident_id").asc()]
    return top_k(rows, order, limit).select(
        "rank", "incident_id", "title", "severity", "market",
        F.col("status").alias("incident_status"), "opened_at",
    )


def recent_feed_incidents(effective: DataFrame, limit: int = 15) -> DataFrame:
    """The newest opened incidents from the live and streamed feeds, any status."""
    rows = effective.where(is_feed_incident("incident_id"))
    order = [F.col("opened_at").desc_nulls_last(), F.col("incident_id").asc()]
    return top_k(rows, order, limit).select(
        "rank", "incident_id", "title", "severity", "market", "status", "opened_at", "updated_at"
    )


def console_open_by_market(overlay_status: DataFrame) -> DataFrame:
    """Open incidents per market label using only the serving store's overlay."""
    return overlay_status.where(F.col("is_open")).groupBy("market_label").agg(
        F.count(F.lit(1)).cast("long").alias("open_count"),
        count_where(F.col("severity_label") == "P1").alias("p1_count"),
    )


# Mirror-status dashboard charts.

def service_mix(incidents: DataFrame, mirror: DataFrame | None = None) -> DataFrame:
    """Open incidents per service type; a missing type is 'Unknown'."""
    rows = at_mirror_status(incidents, mirror).where(is_open("status"))
    return rows.groupBy(F.coalesce(F.col("service_type"), F.lit("Unknown")).alias("service_type")).agg(
        F.count(F.lit(1)).cast("long").alias("incident_count")
    )


def status_mix(incidents: DataFrame, mirror: DataFrame | None = None) -> DataFrame:
    """Incidents per status, for the open statuses and RESOLVED."""
    rows = at_mirror_status(incidents, mirror).where(
        is_in("status", (*OPEN_STATUSES, "RESOLVED"))
    )
    return rows.groupBy("status").agg(F.count(F.lit(1)).cast("long").alias("cnt"))


def incident_trend(incidents: DataFrame, as_of: str, days: int = 14) -> DataFrame:
    """Incidents opened per UTC day since midnight `days` days back, any status."""
    rows = incidents.where(F.col("opened_at") >= window_start(as_of, days))
    return rows.groupBy(F.to_date("opened_at").alias("day")).agg(
        F.count(F.lit(1)).cast("long").alias("incidents")
    )


def open_incidents(incidents: DataFrame) -> DataFrame:
    """Every incident open at its own status, ranked newest opened first (no limit)."""
    rows = incidents.where(is_open("status"))
    order = [F.col("opened_at").desc_nulls_last(), F.col("incident_id").asc()]
    return ranked(rows, order).select(
        "rank", "incident_id", "title", "severity", "status", "market", "updated_at"
    )


def count_open(incidents: DataFrame, market: str, severity: str) -> DataFrame:
    """Open incidents with exactly this market and severity, as one row (0 when none)."""
    rows = incidents.where(
        (F.col("market") == market) & (F.col("severity") == severity) & is_open("status")
    )
    return rows.agg(F.count(F.lit(1)).cast("long").alias("open_incidents"))


# Reports over KPI views.

def market_severity_matrix(by_market: DataFrame) -> DataFrame:
    """Market by P1..P4 open counts, zero-filled; blank markets are left out."""
    rows = by_market.where(F.col("market").isNotNull() & (F.col("market") != ""))
    return rows.groupBy("market").agg(
        *[
            F.coalesce(
                F.sum(F.when(F.col("severity") == s, F.col("open_incidents"))), F.lit(0)
            ).cast("long").alias(s.lower())
            for s in SEVERITY_COLUMNS
        ]
    )


def severity_totals(by_market: DataFrame) -> DataFrame:
    """Open incidents per severity, summed over markets."""
    return by_market.groupBy("severity").agg(F.sum("open_incidents").cast("long").alias("total"))


def rank_markets(by_market: DataFrame) -> DataFrame:
    """Market and severity groups ranked by open count, then market, then severity."""
    order = [
        F.col("open_incidents").desc(),
        F.col("market").asc_nulls_first(),
        F.col("severity").asc_nulls_first(),
    ]
    return ranked(by_market, order).select(
        "rank", "market", "severity", "open_incidents", "oldest_opened_at"
    )


def slowest_resolution(mttr: DataFrame, limit: int = 12) -> DataFrame:
    """Groups with the longest mean time to resolve, rounded to one decimal."""
    rows = mttr.withColumn("avg_hours", F.round("avg_hours_to_resolve", 1))
    order = [
        F.col("avg_hours").desc(),
        F.col("avg_hours_to_resolve").desc(),
        F.col("market").asc_nulls_first(),
        F.col("service_type").asc_nulls_first(),
    ]
    return top_k(rows, order, limit).select("rank", "market", "avg_hours", "incident_count")


def orders_by_status(sla: DataFrame) -> DataFrame:
    """Orders per status from the fulfillment view."""
    return sla.groupBy("status").agg(F.sum("order_count").cast("long").alias("order_count"))


def provisioning_slice(sla: DataFrame) -> DataFrame:
    """Fulfillment rows in provisioning, as market, service type and count."""
    return sla.where(F.col("status") == "PROVISIONING").select("market", "service_type", "order_count")


def technician_capacity(utilization: DataFrame) -> DataFrame:
    """Available versus busy technician-link counts per market (blank markets left out)."""
    rows = utilization.where(F.col("market").isNotNull() & (F.col("market") != ""))
    avail = F.coalesce(F.col("status") == "AVAILABLE", F.lit(False))
    return rows.groupBy("market").agg(
        F.sum(F.when(avail, F.col("technician_count")).otherwise(0)).cast("long").alias("available"),
        F.sum(F.when(~avail, F.col("technician_count")).otherwise(0)).cast("long").alias("busy"),
    )


# Current-table console charts.

def provisioning_by_market(orders: DataFrame) -> DataFrame:
    """Orders in provisioning per market."""
    return orders.where(F.col("status") == "PROVISIONING").groupBy("market").agg(
        F.count(F.lit(1)).cast("long").alias("order_count")
    )


def technician_availability(technicians: DataFrame) -> DataFrame:
    """Available and busy technicians per market; other statuses count in neither."""
    return technicians.groupBy("market").agg(
        count_where(F.col("status") == "AVAILABLE").alias("available_count"),
        count_where(is_in("status", ("DISPATCHED", "OFF_DUTY"))).alias("busy_count"),
    )


def technician_roster(technicians: DataFrame, market: str | None = None) -> DataFrame:
    """Technicians (of one market, if given) ranked by status, then highest skill."""
    rows = technicians if not market else technicians.where(F.col("market") == market.upper())
    order = [
        F.col("status").asc_nulls_first(),
        F.col("skill_level").desc_nulls_last(),
        F.col("technician_id").asc(),
    ]
    return ranked(rows, order).select(
        "rank", "technician_id", "technician_name", "market", "status", "skill_level"
    )


def table_counts(incidents: DataFrame, replica: DataFrame) -> DataFrame:
    """Row counts of the incident table and of the serving copy."""
    # A count without groups gives a row for an empty table too.
    tables = {"service_incident": incidents, "ops_replica": replica}
    counts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ]
    return counts[0].unionByName(counts[1])


def account_exposure(
    accounts: DataFrame, effective: DataFrame, orders: DataFrame, as_of: str
) -> DataFrame:
    """Per account: open incidents at live status, and orders in provisioning or overdue.

    Incidents and orders are counted per account before they are joined, so neither
    multiplies the other and a large account moves as one row.
    """
    open_rows = effective.where(is_in("status", OPEN_STATUSES))
    incidents = open_rows.groupBy(F.col("customer_account_id").alias("account_id")).agg(
        F.count(F.lit(1)).alias("open_incidents"),
        F.count_if(F.col("severity") == "P1").alias("open_p1_incidents"),
        F.min("opened_at").alias("oldest_opened_at"),
    )
    late = F.col("promised_date") < F.to_date(F.lit(as_of))
    pending = orders.where(F.col("status") == "PROVISIONING").groupBy(
        F.col("customer_account_id").alias("account_id")
    ).agg(F.count(F.lit(1)).alias("orders_in_provisioning"), F.count_if(late).alias("overdue_orders"))
    counts = ["open_incidents", "open_p1_incidents", "orders_in_provisioning", "overdue_orders"]
    return (
        accounts.join(incidents, "account_id", "left").join(pending, "account_id", "left").na.fill(0, counts)
        .select("account_id", "account_name", "tier", "market", *counts[:2], "oldest_opened_at", *counts[2:])
    )


# Audit, overlay and run-history lists.

def recent_audit(audit: DataFrame, agent: str = AGENT_AUTHOR, limit: int = 15) -> DataFrame:
    """The newest audit rows of one agent."""
    rows = audit.where(F.col("agent_name") == agent)
    order = [F.col("created_at").desc(), F.col("request_id").desc(), F.col("tool_name").asc()]
    return top_k(rows, order, limit).select(
        "rank", "request_id", "tool_name", "user_id", "query_text", "result_summary", "created_at"
    )


def recent_overlay(overlay: DataFrame, limit: int = 12) -> DataFrame:
    """The most recently updated overlay rows."""
    order = [F.col("updated_at").desc(), F.col("incident_id").asc()]
    return top_k(overlay, order, limit).select(
        "rank", "incident_id", "status", "ops_notes", "updated_at", "updated_by"
    )


def recent_history(runs: DataFrame, limit: int = 25) -> DataFrame:
    """Newest timed runs of both serving paths; the count is clamped to 1..100."""
    n = max(1, min(100, int(limit)))
    order = [F.col("created_at").desc(), F.col("run_id").asc()]
    return top_k(runs, order, n).select(
        "rank", "run_id", "operation", "path", "latency_ms", "detail", "created_at"
    )


def kpi_delta(before: DataFrame, after: DataFrame) -> DataFrame:
    """Each headline figure before and after a change, one row per metric."""
    names = list(before.columns)
    b = before.unpivot([], names, "metric", "before")
    a = after.unpivot([], names, "metric", "after")
    return b.join(a, "metric").select(
        "metric",
        F.col("before").cast("long").alias("before"),
        F.col("after").cast("long").alias("after"),
        (F.col("after") - F.col("before")).cast("long").alias("delta"),
    )

