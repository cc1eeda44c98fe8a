"""Refreshes that cost what has changed: of the current tables, and of the dispatch board.

A state folder holds the current tables, the ops mirror and a table of landing marks, which say
how far each change log has been read. Every refresh reads one folder and writes the next.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from servicegrid.config import configure_session, resolve_as_of
from servicegrid.jobs.tables import ServiceTables, out_dir
from servicegrid.operators.digests import changed_keys, key_digests
from servicegrid.operators.upsert import replace_by_key
from servicegrid.plans import board as board_plans
from servicegrid.plans import state
from servicegrid.schemas import (
    CHANGED_ENTITIES,
    CUSTOMER_ACCOUNT,
    DISPATCH_BOARD,
    FIELD_TECHNICIAN,
    LANDING_MARKS,
    SERVICE_INCIDENT,
    SERVICE_ORDER,
)
from servicegrid.sources.landing import read_declared, read_landed, read_or_empty, write_snapshot, write_snapshots

# Stored table: its change log, its schema (the key comes first) and how it is built.
ENTITY_TABLES = {
    "customer_account": ("account_log", CUSTOMER_ACCOUNT, state.current_accounts),
    "service_incident": ("incident_log", SERVICE_INCIDENT, state.current_incidents),
    "service_order": ("order_log", SERVICE_ORDER, state.current_orders),
    "field_technician": ("technician_log", FIELD_TECHNICIAN, state.current_technicians),
}
MARKS = "landing_marks"


def merge_landed(stored: DataFrame, landed: DataFrame) -> DataFrame:
    """The rows of `landed` that replace or join those of `stored`, with what they change.

    Both hold current rows, one per key, the first column. A landed row wins unless the stored
    one is newer: it landed later, which decides ties. `_change` is `insert` or `update`, and
    `_changed` names the columns of an update that differ, none if the row is as before.
    """
    key, *values = stored.columns
    old = stored.select(F.col(key), F.struct(*values).alias("_old"))
    joined = landed.join(old, key, "left")
    wins = F.col("_old").isNull() | (F.col("updated_at") >= F.col("_old.updated_at"))
    differing = F.array_compact(
        F.array(*[F.when(~F.col(c).eqNullSafe(F.col("_old").getField(c)), F.lit(c)) for c in sorted(values)])
    )
    new = F.col("_old").isNull()
    return joined.where(wins).select(
        *stored.columns, F.when(new, "insert").otherwise("update").alias("_change"), F.when(~new, differing).alias("_changed")
    )


def refresh_landed(
    spark: SparkSession,
    root: str,
    previous: str | None = None,
    out: str | None = None,
    until: dt.datetime | None = None,
    as_of: str | None = None,
) -> DataFrame:
    """Merge what has landed since the state in `previous` was stored, and store the next state.

    Only log rows that landed from the previous mark on, and before `until` if given, are
    read; without `previous`, all of them. The stored tables equal those of a refresh from the
    whole logs, however the landings are divided. Returns the changed entities: (table_name,
    entity_id, change, changed_columns).

    Without `until`, the last instant read may still have been landing, so the next refresh
    starts with it; reading a row twice changes nothing.
    """
    configure_session(spark)
    as_of = resolve_as_of(spark, as_of)
    out = out_dir(spark, "landed", out)
    marks = {}
    if previous is not None:
        marks = {r.log_name: r.read_until for r in spark.read.schema(LANDING_MARKS).parquet(f"{previous}/{MARKS}").collect()}
    changes, tables, reached = {}, {}, []
    for name, (log, schema, current) in ENTITY_TABLES.items():
        rows = read_landed(spark, root, log, marks.get(log), until)
        stored = spark.createDataFrame([], schema) if previous is None else read_declared(spark, f"{previous}/{name}", schema)
        changes[name] = (merge_landed(stored, current(rows, as_of)), f"{out}/changes/{name}")
        tables[name] = stored
        last = until or rows.agg(F.max("landed_at")).first()[0] or marks.get(log)
        reached.append((log, last))
    # The changes are stored first: the next tables and the report both read them.
    changed = write_snapshots(changes)
    current_tables = {
        name: (replace_by_key(stored, changed[name].select(*stored.columns), stored.columns[:1]), f"{out}/{name}")
        for name, stored in tables.items()
    }
    written = write_snapshots(current_tables)
    write_snapshot(state.ops_mirror(written["service_incident"]), f"{out}/service_incident_ops")
    # The marks come last: a folder without them is not a finished state.
    write_snapshot(spark.createDataFrame(reached, LANDING_MARKS), f"{out}/{MARKS}")
    report = None
    for name, rows in changed.items():
        listed = rows.where((F.col("_change") == "insert") | (F.size("_changed") > 0)).select(
            F.lit(name).alias("table_name"), F.col(rows.columns[0]).alias("entity_id"),
            F.col("_change").alias("change"), F.col("_changed").alias("changed_columns"),
        )
        report = listed if report is None else report.unionByName(listed)
    return report.to(CHANGED_ENTITIES)


def refresh_stored_board(spark: SparkSession, root: str, before: str, after: str, out: str | None = None) -> DataFrame:
    """Bring the dispatch board stored with state `before` up to state `after`; store and return it.

    The caller does not say what has changed: digests of the two states show which incidents,
    accounts, technicians and links differ, and only the board rows of affected incidents
    are rebuilt. The bridge is the stored one of each state, else the input table.
    """
    old, new = (ServiceTables(spark, root, state_dir=folder) for folder in (before, after))
    changed = {}
    for name, key in (("incidents", "incident_id"), ("accounts", "account_id"), ("technicians", "technician_id"), ("assignments", "incident_id")):
        # Columns that the board does not show cannot change it.
        shown = [c for c in getattr(new, name).columns if c not in ("description", "resolved_at", "updated_at", "assigned_by")]
        digests = [key_digests(getattr(t, name).select(*shown), key) for t in (old, new)]
        changed[name] = changed_keys(*digests, key)
    states = [{"incidents": t.incidents, "assignments": t.assignments, "accounts": t.accounts, "technicians": t.technicians} for t in (old, new)]
    stored = read_or_empty(spark, f"{before}/dispatch_board", DISPATCH_BOARD)
    board = board_plans.incremental_refresh(stored, *states, changed)
    return write_snapshot(board, f"{out_dir(spark, 'board', out)}/dispatch_board")
