"""Keeping the serving store's copy of the ops mirror in step with the pipeline.

A snapshot sync replaces the copy as a whole. A changed-keys sync compares the
copy with the mirror by incident and emits only insert, update and delete rows,
for the serving store to apply; applying them yields the mirror exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servicegrid.schemas import OPS_MIRROR

COMPARED = ("status", "assigned_technician_id", "ops_notes", "updated_at", "updated_by")


def replica_changes(mirror: DataFrame, replica: DataFrame) -> DataFrame:
    """Rows that turn `replica` into `mirror`: change is insert, update or delete.

    Columns compare exactly, two NULLs being equal. Insert and update rows carry
    the mirror's values; delete rows carry NULLs.
    """
    m = mirror.select(*OPS_MIRROR.fieldNames()).withColumn("_in_m", F.lit(True))
    r = replica.select(
        "incident_id", *[F.col(c).alias(f"_r_{c}") for c in COMPARED]
    ).withColumn("_in_r", F.lit(True))
    j = m.join(r, "incident_id", "full_outer")
    in_m = F.coalesce(F.col("_in_m"), F.lit(False))
    in_r = F.coalesce(F.col("_in_r"), F.lit(False))
    same = F.lit(True)
    for c in COMPARED:
        same = same & F.col(c).eqNullSafe(F.col(f"_r_{c}"))
    change = (
        F.when(in_m & ~in_r, F.lit("insert"))
        .when(~in_m & in_r, F.lit("delete"))
        .when(~same, F.lit("update"))
    )
    return j.withColumn("change", change).where(F.col("change").isNotNull()).select(
        "incident_id", "change", *[F.when(in_m, F.col(c)).alias(c) for c in COMPARED]
    )


def apply_changes(replica: DataFrame, changes: DataFrame) -> DataFrame:
    """What the serving store does with change rows: delete, then upsert by incident."""
    kept = replica.select(*OPS_MIRROR.fieldNames()).join(
        changes.select("incident_id"), "incident_id", "left_anti"
    )
    upserts = changes.where(F.col("change") != "delete").select(*OPS_MIRROR.fieldNames())
    return kept.unionByName(upserts)
