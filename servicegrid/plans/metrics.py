"""The five KPI views of service delivery.

They read current tables at mirror status. The mirror built by the refresh is a
projection of the incidents themselves, so mirror status equals the incident's
own status; a separately stored mirror can be passed to override it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servicegrid.functions.columns import count_where, is_feed_incident, is_open, ts_literal
from servicegrid.operators.joins import left_join_fanout
from servicegrid.plans.board import active_links
from servicegrid.plans.state import read_overlay


def at_mirror_status(incidents: DataFrame, mirror: DataFrame | None = None) -> DataFrame:
    """Incidents whose `status` is the mirror's when it has one, else their own."""
    if mirror is None:
        return incidents
    mr = read_overlay(mirror.select("incident_id", "status", "ops_notes", "updated_at", "updated_by"))
    return (
        incidents.join(mr.select("incident_id", F.col("status").alias("_m")), "incident_id", "left")
        .withColumn("status", F.coalesce("_m", "status"))
        .drop("_m")
    )


def window_start(as_of: str, days: int):
    """Midnight UTC `days` days before the reporting instant's date."""
    return F.date_sub(F.to_date(ts_literal(as_of)), days).cast("timestamp")


def open_incidents_by_market(incidents: DataFrame, mirror: DataFrame | None = None) -> DataFrame:
    """Open incidents and the oldest open time per market and severity."""
    rows = at_mirror_status(incidents, mirror).where(is_open("status"))
    return rows.groupBy("market", "severity").agg(
        F.count(F.lit(1)).cast("long").alias("open_incidents"),
        F.min("opened_at").alias("oldest_opened_at"),
    )


def incident_mttr(incidents: DataFrame, as_of: str, days: int = 30) -> DataFrame:
    """Mean whole hours to resolve per market and service type, for recent incidents.

    Incidents opened at or after midnight `days` days back (no upper bound), any
    status; an unresolved one counts at its age at `as_of`. Each duration is
    truncated to whole hours before averaging.
    """
    rows = incidents.where(F.col("opened_at") >= window_start(as_of, days))
    hours = F.timestamp_diff(
        "HOUR", F.col("opened_at"), F.coalesce(F.col("resolved_at"), ts_literal(as_of))
    )
    return rows.groupBy("market", "service_type").agg(
        F.avg(hours).cast("double").alias("avg_hours_to_resolve"),
        F.count(F.lit(1)).cast("long").alias("incident_count"),
    )


def order_fulfillment_sla(orders: DataFrame, as_of: str) -> DataFrame:
    """Orders and on-track orders (promised on or after today, any status) per group."""
    today = F.to_date(ts_literal(as_of))
    return orders.groupBy("market", "service_type", "status").agg(
        F.count(F.lit(1)).cast("long").alias("order_count"),
        count_where(F.col("promised_date") >= today).alias("on_track_count"),
    )


def technician_utilization(technicians: DataFrame, assignments: DataFrame) -> DataFrame:
    """Technicians and active assignments per market, status and skill level.

    `technician_count` counts technician-link pairs (an unlinked technician once),
    so a technician with two active links counts twice; `distinct_technicians`
    counts each technician once.
    """
    links = active_links(assignments).select(
        "technician_id", F.col("incident_id").alias("_link_incident")
    )
    tech = technicians.select("technician_id", "market", "status", "skill_level")
    paired = left_join_fanout(tech, links, ["technician_id"])
    return paired.groupBy("market", "status", "skill_level").agg(
        F.count(F.lit(1)).cast("long").alias("technician_count"),
        F.countDistinct("_link_incident").cast("long").alias("active_assignments"),
        F.countDistinct("technician_id").cast("long").alias("distinct_technicians"),
    )


def headline_counts(
    incidents: DataFrame,
    orders: DataFrame,
    technicians: DataFrame,
    with_feed: bool = False,
) -> DataFrame:
    """The headline numbers in one row, from one aggregate over all three tables.

    Each table is reduced to a few flag columns and the three are unioned, so the
    single aggregate scans each table once, with no join between one-row results.
    """
    false = F.lit(False)
    null_ts = F.lit(None).cast("timestamp")
    inc = incidents.select(
        is_open("status").alias("_open"),
        (is_open("status") & (F.col("severity") == "P1")).alias("_p1"),
        false.alias("_prov"),
        false.alias("_avail"),
        F.lit(True).alias("_incident"),
        F.col("incident_id").alias("_id"),
        F.col("updated_at").alias("_updated"),
    )
    ords = orders.select(
        false.alias("_open"), false.alias("_p1"), (F.col("status") == "PROVISIONING").alias("_prov"),
        false.alias("_avail"), false.alias("_incident"), F.lit(None).cast("string").alias("_id"),
        null_ts.alias("_updated"),
    )
    techs = technicians.select(
        false.alias("_open"), false.alias("_p1"), false.alias("_prov"),
        (F.col("status") == "AVAILABLE").alias("_avail"), false.alias("_incident"),
        F.lit(None).cast("string").alias("_id"), null_ts.alias("_updated"),
    )
    rows = inc.unionByName(ords).unionByName(techs)
    aggs = [
        count_where(F.col("_open")).alias("total_open_incidents"),
        count_where(F.col("_p1")).alias("open_p1_incidents"),
        count_where(F.col("_prov")).alias("orders_in_provisioning"),
        count_where(F.col("_avail")).alias("available_technicians"),
    ]
    if with_feed:
        aggs += [
            count_where(F.col("_incident") & is_feed_incident("_id")).alias("stream_incidents"),
            F.max("_updated").alias("last_gold_update"),
        ]
    return rows.agg(*aggs)


def executive_summary(
    incidents: DataFrame,
    orders: DataFrame,
    technicians: DataFrame,
    mirror: DataFrame | None = None,
) -> DataFrame:
    """Open incidents, open P1s, orders in provisioning, available technicians."""
    return headline_counts(at_mirror_status(incidents, mirror), orders, technicians)


def open_and_assigned(incidents: DataFrame, mirror: DataFrame, writeback: DataFrame, assignments: DataFrame) -> DataFrame:
    """Per market: incidents open at mirror status and at live status, and incidents with an active link.

    Live status is the writeback's, then the mirror's, then the incident's own. Every market of
    an incident has a row, NULL included.
    """
    def status_of(overlay: DataFrame, name: str) -> DataFrame:
        return read_overlay(overlay).select("incident_id", F.col("status").alias(name))

    linked = active_links(assignments).select("incident_id").distinct().withColumn("_linked", F.lit(True))
    rows = incidents.select("incident_id", "market", "status").join(status_of(mirror, "_mirror"), "incident_id", "left")
    rows = rows.join(status_of(writeback, "_live"), "incident_id", "left").join(linked, "incident_id", "left")
    return rows.groupBy("market").agg(
        count_where(is_open(F.coalesce("_mirror", "status"))).alias("kpi_open"),
        count_where(is_open(F.coalesce("_live", "_mirror", "status"))).alias("live_open"),
        count_where(F.col("_linked")).alias("assigned"),
    )
