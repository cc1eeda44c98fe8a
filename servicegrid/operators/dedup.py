"""Latest row per key.

Batch: `row_number() = 1` over the key, newest first. Spark plans a partial
group limit in every map task before the shuffle, so a key that holds a third
of all rows sends at most one row per map task across the network, and the
final limit only compares those survivors.

Streaming: window functions are not available on streams, so `fold_latest`
keeps the newest row per key with a grouped `max` over a struct that starts
with the ordering columns; the state store then holds one row per key.

Both break ties on the ordering columns by the remaining columns (greatest
wins), so the result never depends on row order or file split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_PACKED = "_latest"
_RN = "_rn"


def _split(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> tuple[list, list, list]:
    keys, order = list(keys), list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    return keys, order, rest


def latest_by_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], unique_order: bool = False
) -> DataFrame:
    """Keep, per key, the row whose `order` columns are greatest, compared left to right.

    NULL sorts lowest within each column. A NULL key forms one group of its own.
    Columns keep their input order. Pass `unique_order=True` when rows that tie
    on `order` are known to be identical (a landing sequence number, say): then
    the other columns are not compared, so later projections can prune them
    down to the scan.
    """
    keys, order, rest = _split(df, keys, order)
    spec = [F.col(c).desc_nulls_last() for c in order + ([] if unique_order else rest)]
    w = Window.partitionBy(*keys).orderBy(*(spec or [F.col(k) for k in keys]))
    return df.withColumn(_RN, F.row_number().over(w)).where(F.col(_RN) == 1).drop(_RN)


def first_by_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], unique_order: bool = False
) -> DataFrame:
    """Like `latest_by_key`, but keeps the row whose `order` columns are least."""
    keys, order, rest = _split(df, keys, order)
    spec = [F.col(c).asc_nulls_first() for c in order]
    spec += [] if unique_order else [F.col(c).desc_nulls_last() for c in rest]
    w = Window.partitionBy(*keys).orderBy(*spec)
    return df.withColumn(_RN, F.row_number().over(w)).where(F.col(_RN) == 1).drop(_RN)


def distinct_copies(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collapse rows recorded more than once, where equal `keys` promise identical rows."""
    return latest_by_key(df, keys, [], unique_order=True)


def fold_latest(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """`latest_by_key` as a grouped aggregate, usable on streaming DataFrames."""
    keys, order, rest = _split(df, keys, order)
    packed = F.max(F.struct(*[F.col(c) for c in order + rest])).alias(_PACKED)
    return df.groupBy(*keys).agg(packed).select(
        *[F.col(c) for c in keys], *[F.col(f"{_PACKED}.{c}").alias(c) for c in order + rest]
    ).select(*df.columns)
