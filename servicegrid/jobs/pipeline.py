"""End-to-end refresh jobs over a landing area: change batches and board upkeep.

The landing area is a folder holding one Parquet folder per change log
(`incident_log.parquet`, ...). These jobs append to it, rebuild current state
from it and keep the stored board and serving replica in step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from servicegrid.jobs.state import _refresh
from servicegrid.jobs.tables import ServiceTables
from servicegrid.plans import board as board_plans
from servicegrid.plans.metrics import executive_summary
from servicegrid.plans.reports import kpi_delta
from servicegrid.plans.state import ops_mirror
from servicegrid.schemas import DECLARED, ENTITY_LOGS
from servicegrid.sources.landing import append_landing, table_path, write_snapshot


def _state(t: ServiceTables) -> dict[str, DataFrame]:
    return {
        "incidents": t.incidents,
        "accounts": t.accounts,
        "technicians": t.technicians,
        "assignments": t.assignments,
    }


def changed_keys(batch: dict[str, DataFrame], assignments: DataFrame | None = None) -> dict[str, DataFrame]:
    """Keys touched by a change batch, per entity, in the shape `incremental_refresh` takes."""
    spark = next(iter(batch.values())).sparkSession

    def keys(entity: str, col: str) -> DataFrame:
        key = ENTITY_LOGS[entity][1]
        if entity in batch:
            return batch[entity].select(F.col(key).alias(col)).distinct()
        return spark.createDataFrame([], f"{col} string")

    links = (
        assignments.select("incident_id").distinct()
        if assignments is not None
        else spark.createDataFrame([], "incident_id string")
    )
    return {
        "incidents": keys("incident", "incident_id"),
        "accounts": keys("account", "account_id"),
        "technicians": keys("technician", "technician_id"),
        "assignments": links,
    }


def refresh_board_incremental(
    stored_board: DataFrame,
    before: ServiceTables,
    after: ServiceTables,
    changed: dict[str, DataFrame],
    out: str,
) -> DataFrame:
    """Rewrite only the affected incidents' rows of the stored board; store and return it."""
    board = board_plans.incremental_refresh(stored_board, _state(before), _state(after), changed)
    return write_snapshot(board, f"{out}/dispatch_board")


def change_batch_refresh(
    spark: SparkSession,
    landing: str,
    batch: dict[str, DataFrame],
    out: str,
    as_of: str | None = None,
) -> DataFrame:
    """Append a change batch, refresh state, sync the replica and board; report KPI deltas.

    `batch` maps an entity name (`incident`, `account`, `order`, `technician`)
    to its new log rows. Before the append, the headline KPIs and the board are
    computed from the landing area as it stands; after it, the entities and the
    mirror are refreshed into `out`, the serving replica is replaced with the new
    mirror, the board is refreshed for the affected incidents only, and the KPIs
    are computed again. Returns one row per KPI: before, after and delta.
    """
    # Both sides come from the landing area, whatever state the session reads.
    prior = ServiceTables(spark, landing, as_of, state_dir="")
    kpis_before = write_snapshot(
        executive_summary(prior.incidents, prior.orders, prior.technicians), f"{out}/kpis_before"
    )
    stored_board = write_snapshot(
        board_plans.dispatch_board(prior.incidents, prior.accounts, prior.technicians, prior.assignments),
        f"{out}/board_before",
    )
    prior_incidents = write_snapshot(prior.incidents, f"{out}/incidents_before")
    for entity, rows in batch.items():
        log = ENTITY_LOGS[entity][0]
        append_landing(rows, table_path(landing, log), DECLARED[log])
    current = ServiceTables(spark, landing, prior.as_of, state_dir="")
    _refresh(spark, landing, current.as_of, out)
    refreshed = spark.read.parquet(f"{out}/service_incident")
    write_snapshot(ops_mirror(refreshed), f"{out}/ops_replica")
    before = {
        "incidents": prior_incidents,
        "assignments": current.assignments,
    }
    after = {
        "incidents": refreshed,
        "accounts": spark.read.parquet(f"{out}/customer_account"),
        "technicians": spark.read.parquet(f"{out}/field_technician"),
        "assignments": current.assignments,
    }
    board = board_plans.incremental_refresh(stored_board, before, after, changed_keys(batch))
    write_snapshot(board, f"{out}/dispatch_board")
    kpis_after = executive_summary(
        refreshed,
        spark.read.parquet(f"{out}/service_order"),
        spark.read.parquet(f"{out}/field_technician"),
    )
    return kpi_delta(kpis_before, kpis_after)
