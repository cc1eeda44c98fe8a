"""Ranked outputs: top-k reports and fully ranked listings.

Every order passed here must be total (end with a unique key), so ranks are
reproducible.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from servicegrid.config import shared_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first `k` rows in `order`, numbered from 1.

    `orderBy().limit()` plans as a distributed top-k (each task keeps its own best
    `k`, then the partial lists are merged), so only `k` rows per task move; the
    numbering then runs over at most `k` rows.
    """
    order = list(order)
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("long"))


def ranked(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Number every row of `df` from 1 in `order`, without gathering the data in one task.

    The rows are range-partitioned and sorted by Spark, each row gets its position
    inside its partition, and a per-partition offset (one row per partition, so
    its size is bounded by the partition count) turns that into a global rank.
    The sorted rows are checkpointed once, to the session's shared folder: two sorts of
    the same rows may cut their ranges differently, so ranks and offsets must come
    from one copy.
    """
    order = list(order)
    positioned = (
        df.orderBy(*order)
        .withColumn("_pos", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright(F.col("_pos"), _LOCAL_BITS))
        .withColumn("_local", F.col("_pos").bitwiseAND((1 << _LOCAL_BITS) - 1))
    )
    shared_dir(df.sparkSession)
    positioned = positioned.checkpoint(eager=True)
    sizes = positioned.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(
                Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select("_part", "_offset")
    return (
        positioned.join(F.broadcast(offsets), "_part")
        .withColumn(rank_col, (F.col("_offset") + F.col("_local") + 1).cast("long"))
        .drop("_pos", "_part", "_local", "_offset")
    )


def rank_within(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    k: int | None,
    rank_col: str = "rank",
) -> DataFrame:
    """Number rows from 1 within each key group, keeping the first `k` if given.

    With a limit, Spark inserts a partial group limit before the shuffle, so a hot
    group contributes at most `k` rows per map task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    out = df.withColumn("_rn", F.row_number().over(w))
    if k is not None:
        out = out.where(F.col("_rn") <= k)
    return out.withColumn(rank_col, F.col("_rn").cast("long")).drop("_rn")


def numbered_within(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], rank_col: str = "position"
) -> DataFrame:
    """Number all rows from 1 within each key group, however large one group is.

    Unlike `rank_within`, which sorts a group in one task, this ranks all rows across tasks
    with the groups one after another, and takes off where each group begins. NULL is a key.
    """
    keys = list(keys)
    placed = ranked(df, [*[F.col(k).asc_nulls_first() for k in keys], *order], "_place")
    begins = placed.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(F.min("_place").alias("_begin"))
    same_group = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    numbered = placed.join(begins, same_group).withColumn(rank_col, F.col("_place") - F.col("_begin") + 1)
    return numbered.select(*df.columns, rank_col)
