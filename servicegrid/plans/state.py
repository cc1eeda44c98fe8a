"""Change logs to current state, the ops mirror and the status overlays.

Each entity log holds one full row image per change. The current table keeps,
per key, the version with the greatest `updated_at` (a NULL `updated_at` counts
as the reporting instant), ties going to the greater landing sequence `_seq`.
Only the winning rows are then conformed (trimmed, upper-cased, parsed), which
gives the same result as conforming every version first, because conforming
never changes the ordering columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from servicegrid.config import OPEN_STATUSES, PIPELINE_AUTHOR
from servicegrid.functions.columns import (
    is_in,
    iso_date,
    nullif_empty,
    strip_spaces,
    ts_literal,
    utc_timestamp,
)
from servicegrid.operators.dedup import latest_by_key
from servicegrid.schemas import (
    CUSTOMER_ACCOUNT,
    FIELD_TECHNICIAN,
    OPS_MIRROR,
    SERVICE_INCIDENT,
    SERVICE_ORDER,
    WRITEBACK,
)


def stamp_updated_at(log: DataFrame, as_of: str) -> DataFrame:
    """Replace a NULL `updated_at` with the reporting instant, as the refresh does."""
    return log.withColumn("updated_at", F.coalesce(F.col("updated_at"), ts_literal(as_of)))


def _latest_versions(log: DataFrame, key: str, as_of: str) -> DataFrame:
    keep = [c for c in log.columns if c not in ("landed_at", "_ingested_at")]
    rows = stamp_updated_at(log.select(*keep), as_of)
    if "_seq" in log.columns:
        # Rows with equal `_seq` are the same landing, so (updated_at, _seq) decides.
        return latest_by_key(rows, [key], ["updated_at", "_seq"], unique_order=True)
    return latest_by_key(rows, [key], ["updated_at"])


# Conforming projections, one per entity. Enum text is upper-cased but not
# trimmed, names and titles lose surrounding spaces, text times become UTC
# timestamps; every other column passes through.

def conform_accounts(rows: DataFrame) -> DataFrame:
    """Trim account names of spaces; upper-case market and tier."""
    return rows.select(
        F.col("account_id").cast("string").alias("account_id"),
        strip_spaces("account_name").alias("account_name"),
        F.upper("market").alias("market"),
        F.upper("tier").alias("tier"),
        F.col("updated_at"),
    ).to(CUSTOMER_ACCOUNT)


def conform_incidents(rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Trim titles; upper-case market, severity, status, service type; parse the text times
    as UTC. Columns named in `keep` (such as `_seq`) follow the 13 incident columns.
    """
    conformed = rows.select(
        F.col("incident_id").cast("string").alias("incident_id"),
        F.col("customer_account_id"),
        F.upper("market").alias("market"),
        F.upper("severity").alias("severity"),
        F.upper("status").alias("status"),
        strip_spaces("title").alias("title"),
        F.col("description"),
        F.upper("service_type").alias("service_type"),
        utc_timestamp("opened_at").alias("opened_at"),
        utc_timestamp("resolved_at").alias("resolved_at"),
        F.col("assigned_technician_id"),
        F.col("ops_notes"),
        F.col("updated_at"),
        *[F.col(c) for c in keep],
    )
    return conformed if keep else conformed.to(SERVICE_INCIDENT)


def conform_orders(rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Upper-case service type, status and market; parse the promised date. Columns named in
    `keep` follow the order columns.
    """
    conformed = rows.select(
        F.col("order_id").cast("string").alias("order_id"),
        F.col("customer_account_id"),
        F.upper("service_type").alias("service_type"),
        F.upper("status").alias("status"),
        F.upper("market").alias("market"),
        iso_date("promised_date").alias("promised_date"),
        F.col("updated_at"),
        *[F.col(c) for c in keep],
    )
    return conformed if keep else conformed.to(SERVICE_ORDER)


def conform_technicians(rows: DataFrame) -> DataFrame:
    """Trim technician names; upper-case market, status and skill level."""
    return rows.select(
        F.col("technician_id").cast("string").alias("technician_id"),
        strip_spaces("technician_name").alias("technician_name"),
        F.upper("market").alias("market"),
        F.upper("status").alias("status"),
        F.upper("skill_level").alias("skill_level"),
        F.col("updated_at"),
    ).to(FIELD_TECHNICIAN)


def current_accounts(log: DataFrame, as_of: str) -> DataFrame:
    """Current accounts from the account log."""
    return conform_accounts(_latest_versions(log, "account_id", as_of))


def current_incidents(log: DataFrame, as_of: str) -> DataFrame:
    """Current incidents from the incident log."""
    return conform_incidents(_latest_versions(log, "incident_id", as_of))


def current_orders(log: DataFrame, as_of: str) -> DataFrame:
    """Current orders from the order log."""
    return conform_orders(_latest_versions(log, "order_id", as_of))


def current_technicians(log: DataFrame, as_of: str) -> DataFrame:
    """Current technicians from the technician log."""
    return conform_technicians(_latest_versions(log, "technician_id", as_of))


def ops_mirror(incidents: DataFrame, updated_by: str = PIPELINE_AUTHOR) -> DataFrame:
    """The per-incident ops projection the serving store and KPI views join to."""
    return incidents.select(
        "incident_id", "status", "assigned_technician_id", "ops_notes", "updated_at",
        F.lit(updated_by).alias("updated_by"),
    ).to(OPS_MIRROR)


def periods(versions: DataFrame, key: str, value: str) -> DataFrame:
    """(key, period_no, value, started_at, ended_at): for how long each key had one value.

    `versions` has the key, the value, `updated_at` and `_seq`. Consecutive versions with one value
    form a period; the last one has no end. Periods are first found within each day of a key,
    then joined where a day begins with the value in which the one before ended. So a key with a
    large share of the log is spread over many tasks, and only one row per day meets in one of them.
    """
    day = [key, "day"]
    in_day = Window.partitionBy(*day).orderBy("updated_at", "_seq")
    same = F.col(value).eqNullSafe(F.lag(value).over(in_day)) & (F.row_number().over(in_day) > 1)
    # A version landed twice follows itself, so it never begins a period.
    starts = versions.withColumn("day", F.to_date("updated_at")).withColumn("same", same).where("not same")
    starts = starts.withColumn("n", F.row_number().over(in_day))

    def nth(column: str, n: int) -> Column:
        return F.max(F.when(F.col("n") == n, F.col(column)))

    days = starts.groupBy(*day).agg(
        F.count(F.lit(1)).alias("found"), nth(value, 1).alias("opens_as"), nth("updated_at", 1).alias("first"),
        nth("updated_at", 2).alias("second"), F.max_by(value, "n").alias("closes_as"),
    )
    by_day = Window.partitionBy(key).orderBy("day")
    later = Window.partitionBy(key).orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    goes_on = F.col("opens_as").eqNullSafe(F.lag("closes_as").over(by_day)) & (F.row_number().over(by_day) > 1)
    days = days.withColumn("goes_on", goes_on.cast("int"))
    days = days.withColumn("earlier", F.sum(F.col("found") - F.col("goes_on")).over(by_day) - F.col("found"))
    begins = F.when(F.col("goes_on") == 1, F.col("second")).otherwise(F.col("first"))
    days = days.select(*day, "goes_on", "earlier", F.min(begins).over(later).alias("next_day_start"))

    found = starts.withColumn("next_start", F.lead("updated_at").over(in_day)).join(days, day)
    return found.where(F.col("n") > F.col("goes_on")).select(
        key, (F.col("earlier") + F.col("n")).alias("period_no"), value, F.col("updated_at").alias("started_at"),
        F.coalesce("next_start", "next_day_start").alias("ended_at"),
    )


def status_periods(log: DataFrame, as_of: str) -> DataFrame:
    """(incident_id, period_no, status, started_at, ended_at, seconds) from the incident log.

    The last period of an incident is open and measured up to `as_of`.
    """
    versions = stamp_updated_at(log.select("incident_id", "_seq", F.upper("status").alias("status"), "updated_at"), as_of)
    end = F.coalesce("ended_at", ts_literal(as_of))
    return periods(versions, "incident_id", "status").withColumn("seconds", F.timestamp_diff("SECOND", "started_at", end))


def read_overlay(overlay: DataFrame) -> DataFrame:
    """The overlay columns an operator edit carries, one row per incident (newest kept)."""
    cols = overlay.select(*WRITEBACK.fieldNames())
    return latest_by_key(cols, ["incident_id"], ["updated_at"])


def effective_incidents(
    incidents: DataFrame,
    writeback: DataFrame,
    mirror: DataFrame | None = None,
) -> DataFrame:
    """Current incidents at live status: writeback, then mirror, then the incident's own.

    Status and notes are each taken from the first source with a non-NULL value,
    whatever its age; empty and lower-case values win as they are. `base_status`
    keeps the incident's own status. Without `mirror`, the mirror is the ops
    projection of these same incidents, whose values equal the incident's, so it
    is not joined at all.
    """
    inc = incidents.withColumnRenamed("status", "base_status").withColumnRenamed(
        "ops_notes", "base_notes"
    )
    wb = read_overlay(writeback).select(
        "incident_id", F.col("status").alias("wb_status"), F.col("ops_notes").alias("wb_notes")
    )
    status: list[Column] = [F.col("wb_status")]
    notes: list[Column] = [F.col("wb_notes")]
    joined = inc.join(wb, "incident_id", "left")
    if mirror is not None:
        mr = read_overlay(mirror.select(*WRITEBACK.fieldNames())).select(
            "incident_id", F.col("status").alias("mr_status"), F.col("ops_notes").alias("mr_notes")
        )
        joined = joined.join(mr, "incident_id", "left")
        status.append(F.col("mr_status"))
        notes.append(F.col("mr_notes"))
    status.append(F.col("base_status"))
    notes.append(F.col("base_notes"))
    return joined.select(
        "incident_id", "customer_account_id", "market", "severity", "base_status",
        F.coalesce(*status).alias("status"),
        "title", "description", "service_type", "opened_at", "resolved_at",
        "assigned_technician_id",
        F.coalesce(*notes).alias("ops_notes"),
        "updated_at",
    )


def console_overlay_status(incidents: DataFrame, replica: DataFrame) -> DataFrame:
    """The console's fallback: overlay the serving store's copy alone, skipping empties.

    Status comes from the replica unless it is NULL or empty, then from the
    incident unless NULL or empty, else OPEN, upper-cased. Notes come from the
    replica whenever it has a non-NULL value (empty text counts). Blank markets
    and severities are labelled UNKNOWN.
    """
    r = read_overlay(replica.select(*WRITEBACK.fieldNames())).select(
        "incident_id", F.col("status").alias("r_status"), F.col("ops_notes").alias("r_notes"),
        F.lit(True).alias("r_exists"),
    )
    j = incidents.join(r, "incident_id", "left")
    status = F.upper(
        F.coalesce(nullif_empty("r_status"), nullif_empty("status"), F.lit("OPEN"))
    )
    notes = F.when(F.col("r_exists") & F.col("r_notes").isNotNull(), F.col("r_notes")).otherwise(
        F.col("ops_notes")
    )
    return j.select(
        "incident_id",
        status.alias("status"),
        notes.alias("ops_notes"),
        F.coalesce(nullif_empty("market"), F.lit("UNKNOWN")).alias("market_label"),
        F.coalesce(nullif_empty("severity"), F.lit("UNKNOWN")).alias("severity_label"),
        "opened_at",
        is_in(status, OPEN_STATUSES).alias("is_open"),
    )
