"""Jobs over the change history: headline figures per landing day and change batch, response times, deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from servicegrid.config import DEFAULT_FIRST_DAY
from servicegrid.jobs.tables import ServiceTables, out_dir
from servicegrid.operators.dedup import distinct_copies
from servicegrid.operators.ranking import ranked
from servicegrid.plans import history, service_levels
from servicegrid.schemas import ENTITY_LOGS
from servicegrid.sources.landing import table_path, write_snapshot


def _logs(t: ServiceTables) -> dict[str, DataFrame]:
    return {"incident": t.incident_log, "order": t.order_log, "technician": t.technician_log}


def kpi_history(
    spark: SparkSession, root: str, as_of: str | None = None, first_day: str = DEFAULT_FIRST_DAY
) -> DataFrame:
    """The headline figures of every day from `first_day` on, as they stood with the changes
    landed by then.
    """
    t = ServiceTables(spark, root, as_of)
    return history.kpi_history(_logs(t), t.as_of, first_day)


def kpi_delta_by_scenario(
    spark: SparkSession, root: str, as_of: str | None = None, out: str | None = None
) -> DataFrame:
    """Land several named change batches in order; report the headline figures before and after each.

    The batches are appended to the change logs in a landing folder of their own, `out`, one
    partition per batch; the logs under `root` are read once and stay as they are. One plan
    gives the state around every batch, so their number does not multiply the work.
    """
    t = ServiceTables(spark, root, as_of)
    out = out_dir(spark, "scenarios", out)
    changes = distinct_copies(t.read("scenario_changes"), ["change_id"])
    batches = write_snapshot(history.number_batches(changes), f"{out}/batches")
    numbered = ranked(changes.join(batches, ["batch_no", "scenario"]), [F.col("batch"), F.col("change_id")], "_change")
    logs, landed = _logs(t), {}
    for entity, log in logs.items():
        last_seq = log.agg(F.coalesce(F.max("_seq"), F.lit(0))).first()[0]
        rows = history.as_log_rows(numbered, entity, t.as_of, last_seq)
        path = table_path(out, ENTITY_LOGS[entity][0])
        rows.write.partitionBy("batch").parquet(path)
        landed[entity] = spark.read.schema(rows.schema).parquet(path)
    return history.kpi_delta_by_batch(logs, landed, batches, t.as_of)


def response_times(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Hours until incidents were first dispatched and resolved, per market and severity."""
    t = ServiceTables(spark, root, as_of)
    return service_levels.response_times(t.incident_log, t.as_of)


def order_delivery_record(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Orders delivered by the date first promised, late and overdue, per market and service type."""
    t = ServiceTables(spark, root, as_of)
    return service_levels.order_delivery_record(t.order_log, t.as_of)


def crew_coverage(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Technicians available and other incidents open in an incident's market when it opened."""
    t = ServiceTables(spark, root, as_of)
    return service_levels.crew_coverage(t.incidents, t.incident_log, t.technician_log, t.as_of)


def incident_timeline(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Every change, assignment, edit and audited call of each incident, beside its status at that time."""
    t = ServiceTables(spark, root, as_of)
    mirror = t.read("ops_mirror") if t.stored_mirror is None else t.stored_mirror
    audit = t.read("audit_log") if t.stored_audit is None else t.stored_audit
    return service_levels.incident_timeline(t.incident_log, t.assignments, t.writeback, mirror, audit, t.as_of)
