"""Figures of a current-state table at many points of its history, without rebuilding it.

A step is a point at which rows arrive: a landing day, a change batch. At each step a key
shows its newest version among everything that arrived so far. Adding up how the versions
shown change from step to step gives the figures of every step from one pass over the log.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def changes_by_step(
    versions: DataFrame, keys: Sequence[str], steps: Sequence[str], order: Sequence[str], flags: Sequence[str]
) -> DataFrame:
    """(steps, flags): by how much the number of keys that show each flag changes at each step.

    `versions` may come in any order and hold rows more than once. Its `order` columns say
    which version of a key is newest, compared left to right with NULL lowest; the columns
    in `flags` are booleans. Steps at which nothing changes are absent.

    Each key is first reduced to one version a step, in the map tasks, so a key with a large
    share of the log moves few rows.
    """
    keys, steps = list(keys), list(steps)
    numbers = [F.coalesce(F.col(f).cast("long"), F.lit(0)).alias(f) for f in flags]
    newest = versions.groupBy(*keys, *steps).agg(F.max(F.struct(*order, *numbers)).alias("newest"))
    arrived = Window.partitionBy(*keys).orderBy(*[F.col(s).asc_nulls_first() for s in steps])
    shown = F.max("newest").over(arrived.rowsBetween(Window.unboundedPreceding, 0))
    before = F.max("newest").over(arrived.rowsBetween(Window.unboundedPreceding, -1))
    moves = newest.select(*steps, shown.alias("shown"), before.alias("before"))
    change = [(F.col(f"shown.{f}") - F.coalesce(f"before.{f}", F.lit(0))).alias(f) for f in flags]
    moves = moves.select(*steps, *change).where(" or ".join(f"`{f}` <> 0" for f in flags))
    return moves.groupBy(*steps).agg(*[F.sum(f).alias(f) for f in flags])


def running_totals(changes: DataFrame, steps: Sequence[str], flags: Sequence[str]) -> DataFrame:
    """Totals after each step. `changes` has one row per step, and all of them meet in one task."""
    so_far = Window.orderBy(*[F.col(s).asc_nulls_first() for s in steps]).rowsBetween(Window.unboundedPreceding, 0)
    return changes.select(*steps, *[F.coalesce(F.sum(f).over(so_far), F.lit(0)).alias(f) for f in flags])
