"""Keyed upserts over immutable Parquet tables.

Each operator takes the current table and a batch of changes and returns the
next table state; the caller writes it to a new location. Every batch is first
reduced to one change per key (partial aggregation), then the target rows of
the changed keys are dropped with an anti join and the changes appended, so the
result is the same however often the batch is applied.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def replace_by_key(target: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every target row whose key is not in `changes`, plus all rows of `changes`.

    `changes` must already hold one row per key and the target's columns.
    """
    keys = list(keys)
    kept = target.join(changes.select(*keys).distinct(), keys, "left_anti")
    return kept.unionByName(changes.select(*target.columns))


def insert_missing(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The target plus the source rows whose key the target lacks; target rows never change."""
    keys = list(keys)
    present = target.select(*keys).distinct()
    added = source.join(present, keys, "left_anti")
    return target.unionByName(added.select(*target.columns))


def pad_to(df: DataFrame, schema_of: DataFrame) -> DataFrame:
    """Add the columns of `schema_of` that `df` lacks, as typed NULLs, in its order."""
    cols = []
    present = set(df.columns)
    for f in schema_of.schema.fields:
        cols.append(F.col(f.name) if f.name in present else F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)
