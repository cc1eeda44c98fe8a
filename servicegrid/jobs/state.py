"""Jobs that build current state: entity tables, the mirror, overlays, expectations.

Every job takes the Spark session and the folder holding the input tables
(one `<name>.parquet` per table) and returns a DataFrame. Jobs that store
tables write them under a fresh folder of the session's shared scratch folder
(`spark.checkpoint.dir`) unless given `out`.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from servicegrid.jobs.tables import ServiceTables, out_dir
from servicegrid.operators.checks import rule_columns
from servicegrid.operators.upsert import insert_missing
from servicegrid.plans import board as board_plans
from servicegrid.plans import quality, state
from servicegrid.plans.views import register_views
from servicegrid.schemas import (
    ASSIGNMENTS,
    EXPECTATION_REPORT,
    TABLE_COUNTS,
    WRITEBACK,
)
from servicegrid.sources.landing import read_landing, read_or_empty


def current_incidents(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """One row per incident: the newest conformed version from the incident log."""
    return ServiceTables(spark, root, as_of).incidents


def current_accounts(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """One row per customer account: the newest conformed version from the account log."""
    return ServiceTables(spark, root, as_of).accounts


def current_orders(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """One row per service order: the newest conformed version from the order log."""
    return ServiceTables(spark, root, as_of).orders


def current_technicians(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """One row per field technician: the newest conformed version from the technician log."""
    return ServiceTables(spark, root, as_of).technicians


def incident_ops_mirror(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """The ops mirror: status, technician and notes of every current incident, authored by
    the pipeline.
    """
    return ServiceTables(spark, root, as_of).mirror


def incident_status_periods(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Every period an incident spent in one status, to measure times to dispatch and to resolve."""
    t = ServiceTables(spark, root, as_of)
    return state.status_periods(t.incident_log, t.as_of)


def effective_incidents(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Current incidents at live status: operator writeback, then mirror, then own."""
    return ServiceTables(spark, root, as_of).effective


def console_overlay_status(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """The console's fallback view of incidents, overlaying the serving copy alone."""
    t = ServiceTables(spark, root, as_of)
    return state.console_overlay_status(t.incidents, t.replica)


def _entity_tables(t: ServiceTables) -> dict[str, DataFrame]:
    return {
        "customer_account": t.accounts,
        "service_incident": t.incidents,
        "service_order": t.orders,
        "field_technician": t.technicians,
    }


def expectation_report(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Pass and fail counts of the nine rules on the current tables; nothing is dropped."""
    return quality.expectation_report(_entity_tables(ServiceTables(spark, root, as_of)))


def required_columns(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """NULL counts of every NOT NULL column of the four current entity tables."""
    return quality.required_columns(_entity_tables(ServiceTables(spark, root, as_of)))


def _write_observed(df: DataFrame, path: str, name: str, extra: list | None = None) -> dict:
    """Write `df` to `path`, counting rows (and any `extra` metrics) during the write."""
    obs = Observation(name)
    df.observe(obs, F.count(F.lit(1)).alias("_rows"), *(extra or [])).write.mode(
        "overwrite"
    ).parquet(path)
    return obs.get


def _write_all(writes: dict[str, tuple[DataFrame, str, list]]) -> dict[str, dict]:
    """Run independent writes as concurrent Spark jobs; return each one's metrics.

    The tables share no stage, so submitting them together lets the scheduler
    fill the cluster instead of running one small job after another.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(writes))) as pool:
        futures = {
            name: pool.submit(_write_observed, df, path, name, extra)
            for name, (df, path, extra) in writes.items()
        }
        return {name: f.result() for name, f in futures.items()}


def _refresh(spark: SparkSession, root: str, as_of: str, out: str) -> tuple[list, dict]:
    """Write the entity tables and the mirror; return expectation rows and row counts."""
    built = {
        "customer_account": state.current_accounts(read_landing(spark, root, "account_log"), as_of),
        "service_incident": state.current_incidents(read_landing(spark, root, "incident_log"), as_of),
        "service_order": state.current_orders(read_landing(spark, root, "order_log"), as_of),
        "field_technician": state.current_technicians(
            read_landing(spark, root, "technician_log"), as_of
        ),
    }
    metrics = _write_all(
        {
            name: (df, f"{out}/{name}", rule_columns(quality.EXPECTATIONS[name]))
            for name, df in built.items()
        }
    )
    rows, counts = [], {}
    for name, m in metrics.items():
        counts[name] = int(m["_rows"])
        for rule in quality.EXPECTATIONS[name]:
            rows.append((name, rule, int(m[rule]), int(m["_rows"] - m[rule])))
    incidents = spark.read.parquet(f"{out}/service_incident")
    mirror = _write_observed(state.ops_mirror(incidents), f"{out}/service_incident_ops", "mirror")
    counts["service_incident_ops"] = int(mirror["_rows"])
    return rows, counts


def refresh_entities(
    spark: SparkSession, root: str, as_of: str | None = None, out: str | None = None
) -> DataFrame:
    """Scheduled refresh: change logs to the four entity tables and the ops mirror.

    Each log is read under its declared schema with an ingest-time column; each
    table is written as a whole new snapshot; the nine expectations are counted
    while the tables are written, and returned as the report. No row is dropped.
    """
    t = ServiceTables(spark, root, as_of)
    rows, _ = _refresh(spark, root, t.as_of, out_dir(spark, "refresh", out))
    return spark.createDataFrame(rows, EXPECTATION_REPORT)


def bootstrap_service_state(
    spark: SparkSession,
    root: str,
    as_of: str | None = None,
    out: str | None = None,
    previous: str | None = None,
) -> DataFrame:
    """Build every analytical table from the landed data and register all views.

    Refreshes the entities and mirror, seeds the bridge and the writeback from
    the stored tables with absent keys only (against `previous`, an earlier
    bootstrap's folder, if given), writes the board snapshot, and registers the
    entities, board and KPI views by name. Returns each table's row count.
    """
    t = ServiceTables(spark, root, as_of, state_dir="")  # what has landed, not what is stored
    out = out_dir(spark, "bootstrap", out)
    if previous and out.rstrip("/") == previous.rstrip("/"):
        raise ValueError("a bootstrap cannot write over the state it reads; give it a new folder")
    _, written = _refresh(spark, root, t.as_of, out)
    counts = list(written.items())
    prev_bridge, prev_wb = spark.createDataFrame([], ASSIGNMENTS), spark.createDataFrame([], WRITEBACK)
    if previous:
        prev_bridge = read_or_empty(spark, f"{previous}/bridge_incident_technician", ASSIGNMENTS)
        prev_wb = read_or_empty(spark, f"{previous}/service_incident_ops_writeback", WRITEBACK)
    bridge = insert_missing(prev_bridge, t.assignments, ["incident_id", "technician_id"])
    wb = insert_missing(prev_wb, t.writeback, ["incident_id"])
    seeded = _write_all(
        {
            "bridge_incident_technician": (bridge, f"{out}/bridge_incident_technician", []),
            "service_incident_ops_writeback": (wb, f"{out}/service_incident_ops_writeback", []),
        }
    )
    counts += [(name, int(m["_rows"])) for name, m in seeded.items()]
    read = spark.read.parquet
    board = board_plans.dispatch_board(
        read(f"{out}/service_incident"),
        read(f"{out}/customer_account"),
        read(f"{out}/field_technician"),
        read(f"{out}/bridge_incident_technician"),
        read(f"{out}/service_incident_ops"),
    )
    m = _write_observed(board, f"{out}/dispatch_board", "board")
    counts.append(("dispatch_board", int(m["_rows"])))
    register_views(spark, out, t.as_of)
    return spark.createDataFrame(counts, TABLE_COUNTS)

