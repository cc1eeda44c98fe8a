"""Jobs for triage requests: search, recommendation, market health, lookups, checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from servicegrid.jobs.tables import ServiceTables
from servicegrid.plans import triage


def search_incidents(
    spark: SparkSession,
    root: str,
    as_of: str | None = None,
    market: str | None = "lakeside",
    severity: str | None = None,
    keyword: str | None = "40%",
    limit: int = 25,
) -> DataFrame:
    """Open incidents at live status matching the search, most urgent first."""
    t = ServiceTables(spark, root, as_of)
    return triage.search_incidents(t.effective, market, severity, keyword, limit)


def recommend_technicians(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """The top five available technicians for each stored recommendation request."""
    t = ServiceTables(spark, root, as_of)
    return triage.recommend_technicians(t.recommend_requests, t.technicians)


def market_health(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Health figures for every market named in the recommendation requests."""
    t = ServiceTables(spark, root, as_of)
    return triage.market_health(t.recommend_requests, t.incidents, t.orders, t.technicians)


def lookup_incidents(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """The incidents named in the dispatch requests, whatever their status, at live status."""
    t = ServiceTables(spark, root, as_of)
    return triage.lookup_incidents(t.effective, t.dispatch_requests)


def lookup_technicians(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """The current technicians named in the dispatch requests."""
    t = ServiceTables(spark, root, as_of)
    return triage.lookup_technicians(t.technicians, t.dispatch_requests)


def validate_dispatch(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Check each dispatch request: existence, shared market, availability warning and
    proposal text.
    """
    t = ServiceTables(spark, root, as_of)
    checked = triage.validate_dispatch(t.dispatch_requests, t.effective, t.technicians)
    return triage.dispatch_checks(checked)


def plan_dispatch_backlog(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """A dispatch plan for every open incident that nobody is assigned to, market by market.

    Nothing is written; dispatch requests made from the plan go through the usual approval.
    """
    t = ServiceTables(spark, root, as_of)
    return triage.plan_backlog(t.effective, t.technicians, t.assignments)
