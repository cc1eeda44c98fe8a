"""Jobs for the dispatch board, the KPI views and the console and dashboard reports.

Each takes the Spark session and the input folder and returns a DataFrame.
Report parameters default to the console's standard requests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from servicegrid.config import OPEN_STATUSES, run_dir
from servicegrid.functions.columns import is_in
from servicegrid.jobs.tables import ServiceTables
from servicegrid.plans import board as board_plans
from servicegrid.plans import metrics, reports
from servicegrid.plans.state import console_overlay_status
from servicegrid.sources.landing import write_snapshot


def dispatch_board(
    spark: SparkSession, root: str, as_of: str | None = None, out: str | None = None
) -> DataFrame:
    """Build the dispatch board, store it as a snapshot and return the stored rows."""
    t = ServiceTables(spark, root, as_of)
    path = out or f"{run_dir(spark, 'board')}/dispatch_board"
    board = board_plans.dispatch_board(t.incidents, t.accounts, t.technicians, t.assignments, t.stored_mirror)
    return write_snapshot(board, path)


def list_board(
    spark: SparkSession,
    root: str,
    as_of: str | None = None,
    statuses: str = ",".join(OPEN_STATUSES),
    market: str | None = None,
    severity: str | None = None,
    limit: int = 100,
) -> DataFrame:
    """The console's incident board: board rows at live status and notes, filtered by status
    (and optionally market and severity), most urgent first, first `limit`.
    """
    t = ServiceTables(spark, root, as_of)
    return board_plans.list_board(t.board, t.writeback, statuses, market, severity, limit)


def open_board_priority(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """The 50 most urgent open rows of the board at mirror status, for the exploration
    report.
    """
    return board_plans.open_board(ServiceTables(spark, root, as_of).board, "priority", 50)


def open_board_unordered(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Every open row of the board at mirror status, in no order, for question answering."""
    rows = ServiceTables(spark, root, as_of).board.where(is_in("incident_status", OPEN_STATUSES))
    return rows.select("incident_id", "title", "severity", "incident_status", "market", "technician_name")


def account_exposure(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Open incidents and pending or overdue orders of every account, to find customers at risk."""
    t = ServiceTables(spark, root, as_of)
    return reports.account_exposure(t.accounts, t.effective, t.orders, t.as_of)


def open_board_newest(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """The 20 most recently opened open rows of the board at mirror status, for the stream
    KPI report.
    """
    return board_plans.open_board(ServiceTables(spark, root, as_of).board, "newest", 20)


def open_board_by_severity(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Every open board row at mirror status, ranked by urgency only (no limit)."""
    return board_plans.open_board(ServiceTables(spark, root, as_of).board, "severity", None)


# KPI views.

def open_incidents_by_market(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """KPI view: open incidents and the oldest open time per market and severity, at mirror
    status.
    """
    t = ServiceTables(spark, root, as_of)
    return metrics.open_incidents_by_market(t.incidents, t.stored_mirror)


def incident_mttr(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """KPI view: mean whole hours to resolve per market and service type over the last 30
    days.
    """
    t = ServiceTables(spark, root, as_of)
    return metrics.incident_mttr(t.incidents, t.as_of)


def order_fulfillment_sla(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """KPI view: orders and on-track orders per market, service type and status."""
    t = ServiceTables(spark, root, as_of)
    return metrics.order_fulfillment_sla(t.orders, t.as_of)


def technician_utilization(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """KPI view: technician-link pairs, active assignments and distinct technicians per
    market, status and skill.
    """
    t = ServiceTables(spark, root, as_of)
    return metrics.technician_utilization(t.technicians, t.assignments)


def executive_summary(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """KPI view: open incidents, open P1s, orders in provisioning and available technicians
    in one row.
    """
    t = ServiceTables(spark, root, as_of)
    return metrics.executive_summary(t.incidents, t.orders, t.technicians, t.stored_mirror)


# Live console figures.

def live_kpis(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Console headline numbers at live status, plus feed incidents and the newest change
    time.
    """
    t = ServiceTables(spark, root, as_of)
    return reports.live_kpis(t.effective, t.orders, t.technicians)


def open_by_market(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Console chart: open and open-P1 incidents per market at live status."""
    return reports.open_by_market(ServiceTables(spark, root, as_of).effective)


def open_by_severity(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Console chart: open incidents per severity at live status, with the urgency rank the
    chart sorts by.
    """
    return reports.open_by_severity(ServiceTables(spark, root, as_of).effective)


def recent_open_incidents(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Console list: the ten most recently opened incidents open at live status."""
    return reports.recent_open_incidents(ServiceTables(spark, root, as_of).effective)


def recent_feed_incidents(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Console list: the fifteen most recently opened live- and stream-feed incidents, any
    status.
    """
    return reports.recent_feed_incidents(ServiceTables(spark, root, as_of).effective)


def console_open_by_market(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Console fallback chart: open and open-P1 incidents per market label, using only the
    serving copy's overlay.
    """
    t = ServiceTables(spark, root, as_of)
    return reports.console_open_by_market(console_overlay_status(t.incidents, t.replica))


# Current-table and mirror-status charts.

def provisioning_by_market(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Console chart: orders in provisioning per market."""
    return reports.provisioning_by_market(ServiceTables(spark, root, as_of).orders)


def technician_availability(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Console chart: available and busy (dispatched or off duty) technicians per market."""
    return reports.technician_availability(ServiceTables(spark, root, as_of).technicians)


def technician_roster(
    spark: SparkSession, root: str, as_of: str | None = None, market: str | None = "lakeside"
) -> DataFrame:
    """Console roster of one market's technicians (all when `market` is None): status, then
    highest skill.
    """
    return reports.technician_roster(ServiceTables(spark, root, as_of).technicians, market)


def open_incidents(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Every incident open at its own status, ranked newest opened first, with no limit."""
    return reports.open_incidents(ServiceTables(spark, root, as_of).incidents)


def service_mix(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Dashboard chart: open incidents per service type at mirror status ('Unknown' for
    none).
    """
    return reports.service_mix(ServiceTables(spark, root, as_of).incidents)


def status_mix(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Dashboard chart: incidents per status for the open statuses and RESOLVED, at mirror
    status.
    """
    return reports.status_mix(ServiceTables(spark, root, as_of).incidents)


def incident_trend(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Dashboard chart: incidents opened per UTC day over the last 14 days, any status."""
    t = ServiceTables(spark, root, as_of)
    return reports.incident_trend(t.incidents, t.as_of)


def count_open(
    spark: SparkSession,
    root: str,
    as_of: str | None = None,
    market: str = "LAKESIDE",
    severity: str = "P1",
) -> DataFrame:
    """How many incidents are open in one market at one severity, at their own status."""
    return reports.count_open(ServiceTables(spark, root, as_of).incidents, market, severity)


# Reports derived from the KPI views.

def market_severity_matrix(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Dashboard heatmap: open incidents per market by severity P1 to P4, zero-filled."""
    return reports.market_severity_matrix(open_incidents_by_market(spark, root, as_of))


def severity_totals(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Open incidents per severity, summed over markets."""
    return reports.severity_totals(open_incidents_by_market(spark, root, as_of))


def rank_markets(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """The market and severity groups of open incidents, ranked largest first."""
    return reports.rank_markets(open_incidents_by_market(spark, root, as_of))


def slowest_resolution(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """The twelve market and service-type groups with the longest mean time to resolve."""
    return reports.slowest_resolution(incident_mttr(spark, root, as_of))


def orders_by_status(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Orders per status, summed from the fulfillment view."""
    return reports.orders_by_status(order_fulfillment_sla(spark, root, as_of))


def provisioning_slice(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Order counts in provisioning per market and service type."""
    return reports.provisioning_slice(order_fulfillment_sla(spark, root, as_of))


def technician_capacity(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Available versus busy technician counts per market, folded from the utilization view."""
    return reports.technician_capacity(technician_utilization(spark, root, as_of))


# Lists over stored tables.

def table_counts(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Health check: row counts of the current incident table and of the serving copy."""
    t = ServiceTables(spark, root, as_of)
    return reports.table_counts(t.incidents, t.replica)


def recent_overlay(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Console list: the twelve most recently updated rows of the serving copy."""
    return reports.recent_overlay(ServiceTables(spark, root, as_of).replica)


def recent_history(
    spark: SparkSession, root: str, as_of: str | None = None, limit: int = 25
) -> DataFrame:
    """Newest timed runs of both serving paths, the count clamped to 1..100."""
    return reports.recent_history(ServiceTables(spark, root, as_of).run_history, limit)
