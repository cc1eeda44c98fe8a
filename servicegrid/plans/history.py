"""The headline figures over time: per landing day, and around each of several change batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from servicegrid.functions.columns import is_open, ts_literal
from servicegrid.operators.history import changes_by_step, running_totals
from servicegrid.plans.state import stamp_updated_at
from servicegrid.schemas import DECLARED, ENTITY_LOGS, EXECUTIVE_SUMMARY

FIGURES = EXECUTIVE_SUMMARY.fieldNames()


def headline_versions(logs: dict[str, DataFrame], as_of: str, keep: list[str]) -> DataFrame:
    """Every version in the logs as (entity, id, updated_at, `keep`, one flag per headline figure)."""
    status = F.upper("status")
    by_entity = {
        "incident": {
            "total_open_incidents": is_open(status),
            "open_p1_incidents": is_open(status) & (F.upper("severity") == "P1"),
        },
        "order": {"orders_in_provisioning": status == "PROVISIONING"},
        "technician": {"available_technicians": status == "AVAILABLE"},
    }
    parts = []
    for entity, conditions in by_entity.items():
        flags = [conditions.get(f, F.lit(False)).alias(f) for f in FIGURES]
        key = F.col(ENTITY_LOGS[entity][1]).alias("id")
        rows = stamp_updated_at(logs[entity], as_of)
        parts.append(rows.select(F.lit(entity).alias("entity"), key, "updated_at", *keep, *flags))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def kpi_history(logs: dict[str, DataFrame], as_of: str, first_day: str) -> DataFrame:
    """The headline figures at the end of every day, from what had landed by then.

    One row per day from `first_day` to that of `as_of`. What landed before counts from the
    first day on; a version older than the one shown changes nothing when it lands late.
    """
    last = F.to_date(ts_literal(as_of))
    first = F.to_date(F.lit(first_day))
    versions = headline_versions(logs, as_of, ["_seq", "landed_at"]).where(F.to_date("landed_at") <= last)
    versions = versions.withColumn("day", F.greatest(F.to_date("landed_at"), first))
    changes = changes_by_step(versions, ["entity", "id"], ["day"], ["updated_at", "_seq"], FIGURES)
    days = logs["incident"].sparkSession.range(1).select(F.explode(F.sequence(first, last)).alias("day"))
    return running_totals(days.join(changes, "day", "left"), ["day"], FIGURES)


def kpi_delta_by_batch(logs: dict[str, DataFrame], landed: dict[str, DataFrame], batches: DataFrame, as_of: str) -> DataFrame:
    """The headline figures before and after each change batch, one row per batch and figure.

    `batches` names every batch, also those that change nothing: (batch, batch_no, scenario),
    numbered from 1 in the order in which they apply. `landed` holds their rows by entity, in the
    columns of that entity's log and with their `batch`.
    """
    versions = headline_versions({e: log.withColumn("batch", F.lit(0)) for e, log in logs.items()}, as_of, ["_seq", "batch"])
    versions = versions.unionByName(headline_versions(landed, as_of, ["_seq", "batch"]))
    changes = changes_by_step(versions, ["entity", "id"], ["batch"], ["updated_at", "_seq"], FIGURES)
    # The log counts as batch 0, the state before the first one.
    every = batches.select("batch").unionByName(batches.sparkSession.range(1).select(F.lit(0).alias("batch")))
    totals = running_totals(every.join(changes, "batch", "left"), ["batch"], FIGURES)
    after = totals.unpivot(["batch"], FIGURES, "metric", "after")
    in_order = Window.partitionBy("metric").orderBy("batch")
    both = after.withColumn("before", F.lag("after").over(in_order)).join(batches, "batch")
    return both.select("batch_no", "scenario", "metric", "before", "after", (F.col("after") - F.col("before")).alias("delta"))


def number_batches(changes: DataFrame) -> DataFrame:
    """(batch, batch_no, scenario) of the named batches in `changes`, few enough to be numbered in one task."""
    order = Window.orderBy("batch_no", "scenario")
    return changes.select("batch_no", "scenario").distinct().withColumn("batch", F.row_number().over(order))


def as_log_rows(changes: DataFrame, entity: str, as_of: str, last_seq: int) -> DataFrame:
    """The changes of one entity in the columns of its log, landing after row `last_seq`, with their `batch`.

    `changes` are numbered by `_change` in the order in which they apply.
    """
    log, key = ENTITY_LOGS[entity]
    rows = changes.where(F.col("entity") == entity).withColumn(key, F.col("entity_id"))
    rows = rows.withColumn("landed_at", ts_literal(as_of)).withColumn("_seq", F.col("_change") + last_seq)
    return rows.select(*DECLARED[log].fieldNames(), "batch")
