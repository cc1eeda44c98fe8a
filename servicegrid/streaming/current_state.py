"""Fold appended incident changes into current state continuously.

The landing folder is read as a file stream under the log's declared schema; the stream's
checkpoint records which files have been read. Each micro-batch stores its newest version of
every incident in it as plain Parquet, partitioned by batch id. Readers take the greatest
(updated_at, _seq) per incident over all batches, so a late, older version never replaces a newer
one, no state expires, and a batch costs its own rows, however large the state is. A batch
replayed after a failure replaces its own partition.

A NULL `updated_at` is stamped with the fixed reporting instant, never the clock, so a replayed
landing or a restart gives the same rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from servicegrid.config import configure_session
from servicegrid.operators.dedup import latest_by_key
from servicegrid.plans.state import conform_incidents, stamp_updated_at
from servicegrid.schemas import INCIDENT_LOG, SERVICE_INCIDENT
from servicegrid.sources.landing import read_or_empty

BATCH = "batch_id"
# The stored versions keep their landing sequence, which decides ties.
CURRENT_WITH_SEQ = StructType([*SERVICE_INCIDENT.fields, StructField("_seq", LongType(), True)])


def write_batch(rows: DataFrame, folder: str, batch_id: int) -> None:
    """Store the rows of one micro-batch, in place of those that an earlier try of it left."""
    rows.write.mode("overwrite").parquet(f"{folder}/{BATCH}={batch_id}")


def read_batches(spark: SparkSession, folder: str, schema: StructType, before: int | None = None) -> DataFrame:
    """The rows of all batches (of those before one, if given) with their `batch_id`."""
    rows = read_or_empty(spark, folder, StructType([*schema.fields, StructField(BATCH, LongType(), True)]))
    return rows if before is None else rows.where(F.col(BATCH) < before)


def incident_stream(
    spark: SparkSession, landing: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The incident landing folder as a stream of appended files."""
    reader = spark.readStream.schema(INCIDENT_LOG)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def stream_current_state(
    spark: SparkSession,
    landing: str,
    checkpoint: str,
    out: str,
    as_of: str,
    max_files_per_trigger: int | None = None,
    on_batch: Callable[[DataFrame, int], None] | None = None,
) -> StreamingQuery:
    """Start the fold; it processes what has landed and stores one partition of `out` per batch.

    Runs with an available-now trigger: it consumes every file present, in as many micro-batches
    as `max_files_per_trigger` gives, then stops; run it again later to resume from `checkpoint`.
    `on_batch(newest, batch_id)` then gets the stored versions of each batch.
    """
    configure_session(spark)

    def store(batch: DataFrame, batch_id: int) -> None:
        versions = stamp_updated_at(batch.drop("landed_at"), as_of)
        newest = latest_by_key(versions, ["incident_id"], ["updated_at", "_seq"], unique_order=True)
        write_batch(conform_incidents(newest, keep=("_seq",)), out, batch_id)
        if on_batch is not None:
            on_batch(spark.read.schema(CURRENT_WITH_SEQ).parquet(f"{out}/{BATCH}={batch_id}"), batch_id)

    return (
        incident_stream(spark, landing, max_files_per_trigger)
        .writeStream.foreachBatch(store)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def newest_versions(spark: SparkSession, out: str) -> DataFrame:
    """The current version of every incident, with its `_seq` and the `batch_id` that brought it."""
    versions = read_batches(spark, out, CURRENT_WITH_SEQ)
    return latest_by_key(versions, ["incident_id"], ["updated_at", "_seq", BATCH], unique_order=True)


def published_state(spark: SparkSession, out: str) -> DataFrame:
    """The current-state table (the 13 current-incident columns) as the batches so far leave it."""
    return newest_versions(spark, out).select(*SERVICE_INCIDENT.fieldNames())
