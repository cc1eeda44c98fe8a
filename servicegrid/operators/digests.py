"""Which keys of a table differ between two snapshots of it.

Each key is reduced to a digest of its rows first, so only keys and digests are exchanged and
compared, not the rows. A key may have several rows, in any order and repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def key_digests(table: DataFrame, key: str) -> DataFrame:
    """(key, rows, digest) for each key of `table`, over all of its columns."""
    # NULL adds nothing to a hash, so each value is preceded by whether it is NULL.
    values = [v for c in table.columns for v in (F.col(c).isNull(), F.col(c))]
    row = F.xxhash64(*values).cast("decimal(20,0)")
    return table.groupBy(key).agg(F.count(F.lit(1)).alias("rows"), F.sum(row).alias("digest"))


def changed_keys(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """The keys that only one of two digest tables has, or that have other rows in each.

    Rows and digests of one table count against those of the other, so every key is compared
    in a single grouping, whose task holds one number pair for it.
    """
    against = after.select(key, (-F.col("rows")).alias("rows"), (-F.col("digest")).alias("digest"))
    both = before.unionByName(against).groupBy(key).agg(F.sum("rows").alias("rows"), F.sum("digest").alias("digest"))
    return both.where((F.col("rows") != 0) | (F.col("digest") != 0)).select(key)
