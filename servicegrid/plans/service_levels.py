"""How well incidents and orders were served, judged by their whole history of changes.

Current tables only hold the last state: a reopened incident has lost its first resolution, and an
order whose date was moved looks punctual. These reports read the change logs instead. One
aggregation per incident or order takes both its current values and its milestones, so the log is
shuffled once, after each task has cut it down to one row per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from servicegrid.functions.columns import is_open, ts_literal, utc_timestamp
from servicegrid.operators.ranking import numbered_within
from servicegrid.plans.state import conform_orders, periods, stamp_updated_at, status_periods

STAGES = {"dispatch": ("DISPATCHED",), "resolution": ("RESOLVED", "CLOSED")}
TENTHS = {"median_hours": 5, "p90_hours": 9}
MICROS_PER_HOUR = 3_600_000_000


def _first_time(statuses: tuple[str, ...]) -> Column:
    return F.min(F.when(F.upper("status").isin(*statuses), F.col("updated_at")))


def _utc_date(time: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86_400).cast("int"))


def response_times(log: DataFrame, as_of: str) -> DataFrame:
    """(market, severity, stage, incidents, reached, mean_hours, median_hours, p90_hours).

    An incident reaches a stage when it first has one of the stage's statuses; reopening it changes
    nothing. Hours count from `opened_at`; incidents without one are left out. Percentiles are exact
    (interpolated between neighbours) and come from ranks found across tasks, so a group may
    hold any share of the incidents. NULL markets and severities are groups of their own.
    """
    newest = F.max_by(F.struct("market", "severity", "opened_at"), F.struct("updated_at", "_seq"))
    incidents = stamp_updated_at(log, as_of).groupBy("incident_id").agg(
        newest.alias("current"), *(_first_time(statuses).alias(stage) for stage, statuses in STAGES.items())
    )
    opened = utc_timestamp("current.opened_at")
    reached = F.explode(F.array(*(F.struct(F.lit(s).alias("stage"), F.col(s).alias("at")) for s in STAGES)))
    times = (
        incidents.withColumn("opened", opened).where("opened is not null").withColumn("reached", reached)
        .select(
            "incident_id",
            # Structs with NULL fields are equal, so they serve as keys of groups and joins.
            F.struct(F.upper("current.market").alias("market"), F.upper("current.severity").alias("severity"), "reached.stage").alias("group"),
            ((F.unix_micros("reached.at") - F.unix_micros("opened")) / MICROS_PER_HOUR).alias("hours"),
        )
    )
    groups = times.groupBy("group").agg(
        F.count(F.lit(1)).alias("incidents"), F.count("hours").alias("reached"), F.avg("hours").alias("mean_hours")
    )
    placed = numbered_within(times.where("hours is not null"), ["group"], [F.col("hours"), F.col("incident_id")])
    placed = placed.join(groups.select("group", "reached"), "group").withColumn("place", F.col("position") - 1)

    def percentile(tenths: int) -> Column:
        place = (F.col("reached") - 1) * tenths
        below, part = F.floor(place / 10), place % 10 / 10
        weight = F.when(F.col("place") == below, 1 - part).when((F.col("place") == below + 1) & (part > 0), part)
        return F.sum(weight * F.col("hours"))

    percentiles = placed.groupBy("group").agg(*(percentile(n).alias(name) for name, n in TENTHS.items()))
    return groups.join(percentiles, "group", "left").select("group.*", "incidents", "reached", "mean_hours", *TENTHS)


def order_delivery_record(log: DataFrame, as_of: str) -> DataFrame:
    """(market, service_type, orders, delivered, on_time, late, overdue, postponed, mean_days_late).

    An order is judged by the first date it was promised for, not by later ones, and counts as
    delivered on the UTC day it first became ACTIVE. Undelivered orders that are not cancelled
    are overdue once that first date has passed. Orders without any promise only count as orders
    and deliveries.
    """
    versions = conform_orders(stamp_updated_at(log, as_of), keep=("_seq",))
    order = F.struct("updated_at", "_seq")
    orders = versions.groupBy("order_id").agg(
        F.max_by(F.struct("market", "service_type", "status"), order).alias("current"),
        F.min_by("promised_date", F.when(F.col("promised_date").isNotNull(), order)).alias("promised"),
        F.max("promised_date").alias("last_promised"),
        _utc_date(_first_time(("ACTIVE",))).alias("delivered_on"),
    )
    late = F.col("delivered_on") > F.col("promised")
    waiting = F.col("delivered_on").isNull() & ~F.col("status").eqNullSafe("CANCELLED")
    return orders.select("current.*", "promised", "last_promised", "delivered_on").groupBy("market", "service_type").agg(
        F.count(F.lit(1)).alias("orders"), F.count("delivered_on").alias("delivered"),
        F.count_if(F.col("delivered_on") <= F.col("promised")).alias("on_time"), F.count_if(late).alias("late"),
        F.count_if(waiting & (F.col("promised") < _utc_date(ts_literal(as_of)))).alias("overdue"),
        F.count_if(F.col("last_promised") > F.col("promised")).alias("postponed"),
        F.avg(F.when(late, F.date_diff("delivered_on", "promised"))).alias("mean_days_late"),
    )


def _placed_periods(log: DataFrame, key: str, counts: Column, as_of: str) -> DataFrame:
    """(key, market, started_at, ended_at): when each key counted, and in which market."""
    place = F.when(counts, F.upper("market")).alias("place")  # NULL while it counts nowhere
    versions = stamp_updated_at(log, as_of).select(key, "_seq", "updated_at", place)
    found = periods(versions, key, "place").where("place is not null")
    return found.select(key, F.col("place").alias("market"), "started_at", "ended_at")


def _moves(found: DataFrame, name: str) -> DataFrame:
    """(market, at, name): one more at the start of a period, one less at its end."""
    ends = F.array(F.struct(F.col("started_at").alias("at"), F.lit(1).alias(name)), F.struct(F.col("ended_at").alias("at"), F.lit(-1).alias(name)))
    return found.select("market", F.inline(ends)).where("at is not null").groupBy("market", "at").agg(F.sum(name).alias(name))


def crew_coverage(incidents: DataFrame, incident_log: DataFrame, technician_log: DataFrame, as_of: str) -> DataFrame:
    """(incident_id, market, severity, opened_at, available_technicians, open_incidents).

    For each current incident: the technicians available in its market at the moment it opened, and
    the other incidents open there, wherever they are and whatever they do now. An incident without
    `opened_at` has NULL for both, one without a market 0.

    Arrivals and departures add up over time, first within each hour of a market and then over its hours,
    so no task holds all of a market's history.
    """
    crews = _placed_periods(technician_log, "technician_id", F.upper("status") == "AVAILABLE", as_of)
    cases = _placed_periods(incident_log, "incident_id", is_open(F.upper("status")), as_of)
    names = ["available_technicians", "open_incidents"]
    asked = incidents.select("incident_id", "market", "severity", "opened_at")
    rows = asked.where("opened_at is not null").withColumn("at", F.col("opened_at")).withColumn("asked", F.lit(True))
    for found, name in zip((crews, cases), names):
        rows = rows.unionByName(_moves(found, name), allowMissingColumns=True)
    rows = rows.withColumn("hour", F.floor(F.unix_seconds("at") / 3600))

    hours = rows.groupBy("market", "hour").agg(*(F.sum(n).alias(n) for n in names))
    earlier = Window.partitionBy("market").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select(F.struct("market", "hour").alias("block"), *(F.sum(n).over(earlier).alias(f"earlier_{n}") for n in names))
    # A range takes in all that happened at the same moment.
    so_far = Window.partitionBy("block").orderBy(F.unix_micros("at")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("block", F.struct("market", "hour"))
    counted = rows.select("*", *(F.sum(n).over(so_far).alias(f"now_{n}") for n in names)).where("asked").join(hours, "block")
    counted = counted.select(
        "incident_id", "market", "severity", "opened_at",
        *((F.coalesce(f"earlier_{n}", F.lit(0)) + F.coalesce(f"now_{n}", F.lit(0))).alias(n) for n in names),
    )

    own = cases.select(F.col("incident_id").alias("own_id"), F.col("market").alias("own_market"), "started_at", "ended_at")
    itself = (
        (F.col("incident_id") == F.col("own_id")) & (F.col("market") == F.col("own_market"))
        & (F.col("opened_at") >= F.col("started_at")) & (F.col("ended_at").isNull() | (F.col("opened_at") < F.col("ended_at")))
    )
    others = F.col("open_incidents") - F.col("own_id").isNotNull().cast("long")
    counted = counted.join(own, itself, "left").withColumn("open_incidents", others).select(*asked.columns, *names)
    return counted.unionByName(asked.where("opened_at is null"), allowMissingColumns=True)


def incident_timeline(
    log: DataFrame, assignments: DataFrame, writeback: DataFrame, mirror: DataFrame, audit: DataFrame, as_of: str
) -> DataFrame:
    """(incident_id, happened_at, source, actor, action, detail, own_status): who changed what.

    Status changes, assignments, edits by operators and agents, and audited calls that name an
    incident, each beside the status the incident had at that moment; NULL before its first one.
    Values stay as they are, events of unknown incidents and equal events included.

    The status is looked up within the event's day and, failing that, taken from the last day before
    it with a change, so a busy incident is spread over its days.
    """
    changes = status_periods(log, as_of)

    def events(df: DataFrame, source: str, at: str, actor: str, action: str, detail: str) -> DataFrame:
        return df.select(
            "incident_id", F.col(at).alias("happened_at"), F.lit(source).alias("source"), F.col(actor).alias("actor"),
            F.col(action).alias("action"), F.col(detail).alias("detail"),
        )

    named = F.regexp_extract("query_text", "(?s)^(?:PROPOSED )?incident_id=([^,]*)", 1)
    calls = audit.where(F.col("query_text").rlike("^(?:PROPOSED )?incident_id=")).withColumn("incident_id", named)
    parts = [
        changes.select(
            "incident_id", F.col("started_at").alias("happened_at"), F.lit("status").alias("source"), F.lit(None).cast("string").alias("actor"),
            F.col("status").alias("action"), F.lit(None).cast("string").alias("detail"), F.struct("period_no", "status").alias("began"),
        ),
        events(assignments, "assignment", "assigned_at", "assigned_by", "assignment_status", "technician_id"),
        events(writeback, "writeback", "updated_at", "updated_by", "status", "ops_notes"),
        events(mirror, "mirror", "updated_at", "updated_by", "status", "ops_notes"),
        events(calls, "audit", "created_at", "user_id", "tool_name", "query_text"),
    ]
    every = parts[0]
    for part in parts[1:]:
        every = every.unionByName(part, allowMissingColumns=True)
    every = every.withColumn("block", F.struct("incident_id", F.to_date("happened_at").alias("day")))

    # The greatest period that has begun, those of the same moment included.
    so_far = Window.partitionBy("block").orderBy(F.unix_micros("happened_at")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    days = every.groupBy("block").agg(F.max("began").alias("last"))
    before = Window.partitionBy("block.incident_id").orderBy("block.day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("block", F.max("last").over(before).alias("earlier"))
    own = F.coalesce("began_so_far", "earlier")["status"]
    return every.withColumn("began_so_far", F.max("began").over(so_far)).join(days, "block").select(
        "incident_id", "happened_at", "source", "actor", "action", "detail", own.alias("own_status")
    )
