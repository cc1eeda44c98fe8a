"""Streams that keep the serving replica, the dispatch board and the KPIs current.

Incident changes arrive as files; accounts, technicians and assignments are read as they stand.
Each micro-batch stores the replica and board rows of its own newest versions, partitioned by
batch id like the state itself. Readers take an incident's rows from the batch that brought its
current version, so rows of outdated versions never show, and no batch reads or rewrites the
rows of others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from servicegrid.config import run_dir
from servicegrid.functions.columns import is_open
from servicegrid.operators.history import changes_by_step
from servicegrid.plans import board as board_plans
from servicegrid.plans.metrics import headline_counts
from servicegrid.plans.state import ops_mirror
from servicegrid.schemas import DISPATCH_BOARD, EXECUTIVE_SUMMARY, OPS_MIRROR, SERVICE_INCIDENT
from servicegrid.sources.landing import write_snapshots
from servicegrid.streaming.current_state import (
    BATCH,
    CURRENT_WITH_SEQ,
    newest_versions,
    read_batches,
    stream_current_state,
    write_batch,
)

STATE = "service_incident"
PER_INCIDENT = {"ops_replica": OPS_MIRROR, "dispatch_board": DISPATCH_BOARD}


def stream_dispatch_board(
    spark: SparkSession,
    landing: str,
    checkpoint: str,
    out: str,
    as_of: str,
    accounts: DataFrame,
    technicians: DataFrame,
    assignments: DataFrame,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the board stream; it keeps `ops_replica`, then `dispatch_board`, under `out`."""
    # Stored once, so that no batch derives them again.
    folder = run_dir(spark, "board-stream")
    fixed = write_snapshots({"accounts": (accounts, f"{folder}/accounts"), "technicians": (technicians, f"{folder}/technicians")})
    # Joined by shuffling: a broadcast would send the whole table through the driver again with every batch.
    fixed = {name: table.hint("merge") for name, table in fixed.items()}

    def refresh(newest: DataFrame, batch_id: int) -> None:
        incidents = newest.select(*SERVICE_INCIDENT.fieldNames())
        write_batch(ops_mirror(incidents), f"{out}/ops_replica", batch_id)
        board = board_plans.board_for(incidents, incidents, fixed["accounts"], fixed["technicians"], assignments)
        write_batch(board, f"{out}/dispatch_board", batch_id)

    return stream_current_state(spark, landing, checkpoint, f"{out}/{STATE}", as_of, max_files_per_trigger, refresh)


def stream_executive_summary(
    spark: SparkSession,
    landing: str,
    checkpoint: str,
    out: str,
    as_of: str,
    orders: DataFrame,
    technicians: DataFrame,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep the headline KPIs current while incident changes stream in.

    Each batch adds what its incidents change to the figures of the batch before: repeated landings
    and many versions of an incident count once, and a batch can lower a count. It reads the status
    and time columns of the stored versions, but rewrites none. Orders and technicians are read as
    they stand when the stream starts.
    """
    static = headline_counts(spark.createDataFrame([], SERVICE_INCIDENT), orders, technicians).first()
    kpis, flags = f"{out}/executive_summary", ["is_open", "is_open_p1"]

    def add(newest: DataFrame, batch_id: int) -> None:
        earlier = read_batches(spark, f"{out}/{STATE}", CURRENT_WITH_SEQ, before=batch_id)
        earlier = earlier.join(newest.select("incident_id"), "incident_id", "left_semi")
        versions = [
            rows.select("incident_id", "updated_at", "_seq", F.lit(step).alias("step"), is_open("status").alias("is_open"),
                        (is_open("status") & (F.col("severity") == "P1")).alias("is_open_p1"))
            for step, rows in enumerate((earlier, newest))
        ]
        changes = changes_by_step(versions[0].union(versions[1]), ["incident_id"], ["step"], ["updated_at", "_seq"], flags)
        change = changes.where("step = 1").first() or {f: 0 for f in flags}
        last = read_batches(spark, kpis, EXECUTIVE_SUMMARY, before=batch_id).orderBy(F.desc(BATCH)).first()
        total, p1 = (last[0], last[1]) if last is not None else (0, 0)
        row = (total + change["is_open"], p1 + change["is_open_p1"], static.orders_in_provisioning, static.available_technicians)
        write_batch(spark.createDataFrame([row], EXECUTIVE_SUMMARY), kpis, batch_id)

    return stream_current_state(spark, landing, checkpoint, f"{out}/{STATE}", as_of, max_files_per_trigger, add)


def published(spark: SparkSession, out: str, name: str) -> DataFrame:
    """`ops_replica`, `dispatch_board` or `executive_summary` under `out`, as the batches so far leave it."""
    if name == "executive_summary":
        rows = read_batches(spark, f"{out}/{name}", EXECUTIVE_SUMMARY)
        return rows.orderBy(F.desc(BATCH)).limit(1).drop(BATCH)
    shown = newest_versions(spark, f"{out}/{STATE}").select("incident_id", BATCH)
    rows = read_batches(spark, f"{out}/{name}", PER_INCIDENT[name])
    return rows.join(shown, ["incident_id", BATCH], "left_semi").select(*PER_INCIDENT[name].fieldNames())


def compact(spark: SparkSession, out: str, into: str) -> None:
    """Store what all batches under `out` leave as one batch of the new folder `into`.

    Run it between two runs of a stream and start the next one with `into` and the same checkpoint:
    reads then no longer pass over outdated versions.
    """
    state = newest_versions(spark, f"{out}/{STATE}")
    last = read_batches(spark, f"{out}/{STATE}", CURRENT_WITH_SEQ).agg(F.max(BATCH)).first()[0]
    if last is None:
        return
    write_batch(state.drop(BATCH), f"{into}/{STATE}", last)
    for name in (*PER_INCIDENT, "executive_summary"):
        rows = published(spark, out, name)
        if not rows.isEmpty():
            write_batch(rows, f"{into}/{name}", last)
