"""Triage: incident search, technician recommendation, market health, dispatch checks.

The console and agent ask these one request at a time; here each takes a table
of requests, so one Spark job answers a whole batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servicegrid.functions.columns import count_where, is_open, nullif_empty, priority_order
from servicegrid.operators.dedup import distinct_copies
from servicegrid.operators.ranking import numbered_within, rank_within, top_k
from servicegrid.plans.board import active_links

RECOMMEND_K = 5


def search_incidents(
    effective: DataFrame,
    market: str | None = None,
    severity: str | None = None,
    keyword: str | None = None,
    limit: int = 25,
) -> DataFrame:
    """Open incidents at live status, optionally filtered, most urgent first.

    The keyword matches literally (`%` and `_` are ordinary characters), ignoring
    case, in the title or the description.
    """
    rows = effective.where(is_open("status"))
    if market:
        rows = rows.where(F.col("market") == market.upper())
    if severity:
        rows = rows.where(F.col("severity") == severity.upper())
    if keyword:
        k = F.lit(keyword.lower())
        hit = F.lower("title").contains(k) | F.lower("description").contains(k)
        rows = rows.where(F.coalesce(hit, F.lit(False)))
    return top_k(rows, priority_order(F.col("incident_id").asc()), limit).select(
        "rank", "incident_id", "title", "severity", "status", "market", "service_type", "opened_at"
    )


def recommend_technicians(requests: DataFrame, technicians: DataFrame, k: int = RECOMMEND_K) -> DataFrame:
    """The top `k` available technicians in each request's market, highest skill first.

    Skills compare as text, and every request's candidates are a prefix of its
    market's list in skill order (those at or above the minimum come first), so
    the best `k` per market are found once, with a partial top-k before the
    shuffle, and each request joins at most `k` rows: no request is paired with
    a whole market.
    """
    available = technicians.where(F.col("status") == "AVAILABLE").select(
        "technician_id", "technician_name", "market", "skill_level", "status"
    )
    order = [F.col("skill_level").desc_nulls_last(), F.col("technician_id").asc()]
    best = rank_within(available, ["market"], order, k, rank_col="_market_rank")
    req = requests.select(
        "request_id",
        F.upper("market").alias("market"),
        F.upper(nullif_empty("min_skill_level")).alias("_min_skill"),
    )
    paired = req.join(best, "market", "inner").where(
        F.col("_min_skill").isNull() | (F.col("skill_level") >= F.col("_min_skill"))
    )
    return paired.select(
        "request_id",
        F.col("_market_rank").alias("rank"),
        "technician_id", "technician_name", "market", "skill_level", "status",
    )


def plan_backlog(effective: DataFrame, technicians: DataFrame, assignments: DataFrame) -> DataFrame:
    """Give the open, unassigned incidents of each market its available technicians.

    The most urgent incident gets the most skilled technician, the next one the next, and
    nobody is planned twice; incidents beyond the number of technicians stay without one. Both
    lists are numbered within their market and joined by position, so neither a market nor
    its pairs ever meet in one task. Incidents without a market have no technicians.
    """
    linked = active_links(assignments).select("incident_id").distinct()
    waiting = effective.where(is_open("status")).join(linked, "incident_id", "left_anti")
    waiting = waiting.select("market", "incident_id", "severity", "title", "opened_at")
    free = technicians.where((F.col("status") == "AVAILABLE") & F.col("market").isNotNull())
    free = free.select("market", "technician_id", "technician_name", "skill_level")
    queue = numbered_within(waiting, ["market"], priority_order(F.col("incident_id").asc()))
    crew = numbered_within(free, ["market"], [F.col("skill_level").desc_nulls_last(), F.col("technician_id").asc()])
    return queue.join(crew, ["market", "position"], "left").select(
        "market", "position", "incident_id", "severity", "title", "opened_at",
        "technician_id", "technician_name", "skill_level",
    )


def market_health(
    markets: DataFrame,
    incidents: DataFrame,
    orders: DataFrame,
    technicians: DataFrame,
) -> DataFrame:
    """Per requested market (as typed): open incidents, open P1s, provisioning, available.

    Markets match upper-cased. `open_p1` counts P1 incidents whose status is
    anything but CLOSED, so RESOLVED ones count. Unknown markets get zeros.
    """
    inc = incidents.groupBy("market").agg(
        count_where(is_open("status")).alias("open_incidents"),
        count_where((F.col("severity") == "P1") & (F.col("status") != "CLOSED")).alias("open_p1"),
    )
    ords = orders.groupBy("market").agg(
        count_where(F.col("status") == "PROVISIONING").alias("orders_provisioning")
    )
    techs = technicians.groupBy("market").agg(
        count_where(F.col("status") == "AVAILABLE").alias("available_technicians")
    )
    req = markets.select("market").distinct().withColumn("_m", F.upper("market"))
    out = req
    for agg in (inc, ords, techs):
        out = out.join(agg.withColumnRenamed("market", "_m"), "_m", "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "market",
        *[
            F.coalesce(F.col(c), zero).alias(c)
            for c in ("open_incidents", "open_p1", "orders_provisioning", "available_technicians")
        ],
    )


def lookup_incidents(effective: DataFrame, ids: DataFrame) -> DataFrame:
    """The named incidents, whatever their status, at live status; unknown ids give nothing."""
    wanted = ids.select("incident_id").distinct()
    return effective.join(wanted, "incident_id", "left_semi").select(
        "incident_id", "title", "severity", "status", "market", "service_type"
    )


def lookup_technicians(technicians: DataFrame, ids: DataFrame) -> DataFrame:
    """The named technicians; unknown ids give nothing."""
    wanted = ids.select("technician_id").distinct()
    return technicians.join(wanted, "technician_id", "left_semi").select(
        "technician_id", "technician_name", "market", "skill_level", "status"
    )


REASONING_TEMPLATE = (
    "Propose dispatch: assign %s (%s) to %s (%s · %s). "
    "Updates bridge_incident_technician + status DISPATCHED on approval."
)
TITLE_CHARS = 60


def validate_dispatch(requests: DataFrame, effective: DataFrame, technicians: DataFrame) -> DataFrame:
    """Check each distinct dispatch request and word the proposal.

    The first error that applies: the incident is missing, the technician is
    missing, or their markets differ as text (two NULL markets agree). A valid
    request whose technician is not exactly AVAILABLE only carries a warning.
    """
    req = distinct_copies(requests, ["request_id"])
    inc = effective.select(
        F.col("incident_id").alias("_i_id"),
        F.col("market").alias("_i_market"),
        F.col("severity").alias("_i_severity"),
        F.col("title").alias("_i_title"),
    )
    tech = technicians.select(
        F.col("technician_id").alias("_t_id"),
        F.col("market").alias("_t_market"),
        F.col("technician_name").alias("_t_name"),
        F.col("status").alias("_t_status"),
    )
    j = (
        req.join(inc, req["incident_id"] == inc["_i_id"], "left")
        .join(tech, req["technician_id"] == tech["_t_id"], "left")
    )
    error = (
        F.when(F.col("_i_id").isNull(), F.lit("incident_not_found"))
        .when(F.col("_t_id").isNull(), F.lit("technician_not_found"))
        .when(~F.col("_i_market").eqNullSafe(F.col("_t_market")), F.lit("market_mismatch"))
    )
    valid = error.isNull()
    text = F.format_string(
        REASONING_TEMPLATE,
        F.coalesce(F.col("_t_name"), F.lit("")),
        F.coalesce(F.col("technician_id"), F.lit("")),
        F.coalesce(F.col("incident_id"), F.lit("")),
        F.coalesce(F.col("_i_severity"), F.lit("")),
        F.coalesce(F.substring(F.col("_i_title"), 1, TITLE_CHARS), F.lit("")),
    )
    return j.select(
        "request_id",
        "incident_id",
        "technician_id",
        valid.alias("valid"),
        error.alias("error"),
        (valid & ~F.coalesce(F.col("_t_status") == "AVAILABLE", F.lit(False))).alias("warning"),
        F.when(valid, text).alias("reasoning"),
        "user_id",
        "ops_notes",
        "requested_at",
    )


def dispatch_checks(validated: DataFrame) -> DataFrame:
    """The public columns of a validation result."""
    return validated.select(
        "request_id", "incident_id", "technician_id", "valid", "error", "warning", "reasoning"
    )
