"""Reading and writing the landing area and stored tables (Parquet folders).

Every read passes a declared schema. Because a schema-on-read scan fills a
column the files lack with NULLs, the physical schema is checked first, so a log
that lost a column fails loudly instead of reporting empty values.

New change logs are laid out by landing day, one folder per UTC day, so that a job
which only needs recent landings reads only their days. Folders without that layout stay
readable and keep theirs when rows are appended.
"""

from __future__ import annotations

import datetime as dt
import re
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from servicegrid.schemas import DECLARED


LANDED_ON = "landed_on"  # partition column of change logs: the UTC day of `landed_at`
FOOTER_READS = 16  # files whose columns are looked up at a time


class MissingColumnsError(ValueError):
    """A stored table lacks columns its declared schema requires."""


def table_path(root: str, name: str) -> str:
    """Location of table `name` under `root`: one Parquet file or folder per table."""
    return f"{root.rstrip('/')}/{name}.parquet"


def _missing(spark: SparkSession, path: str, schema: StructType) -> list[str]:
    present = set(spark.read.parquet(path).schema.fieldNames())
    return [name for name in schema.fieldNames() if name not in present]


def check_columns(spark: SparkSession, path: str, schema: StructType) -> None:
    """Raise if the table at `path` lacks any column of `schema` (reads one footer)."""
    if missing := _missing(spark, path, schema):
        raise MissingColumnsError(f"{path} lacks declared columns {missing}")


def check_every_file(rows: DataFrame, schema: StructType, since: str | None = None) -> None:
    """Raise if any file of a scan lacks a column of `schema`; a table can hold files of several ages.

    The footers are read by small Spark jobs, several at a time. Days before `since`
    (`YYYY-MM-DD`) are skipped where the table is laid out by landing day.
    """
    day = re.compile(f"/{LANDED_ON}=([0-9-]+)/")
    files = [unquote(f) for f in rows.inputFiles()]
    if since is not None:
        files = [f for f in files if not (found := day.search(f)) or found[1] >= since]
    with ThreadPoolExecutor(max_workers=FOOTER_READS) as pool:
        found = pool.map(lambda file: _missing(rows.sparkSession, file, schema), files)
        lacking = {file: missing for file, missing in zip(files, found) if missing}
    if lacking:
        file, missing = next(iter(lacking.items()))
        raise MissingColumnsError(f"{len(lacking)} of {len(files)} files lack declared columns; {file} lacks {missing}")


def read_declared(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet at `path` under `schema`, after checking that every column exists."""
    check_columns(spark, path, schema)
    rows = spark.read.schema(schema).parquet(path)
    return rows.select(*schema.fieldNames()) if LANDED_ON in rows.columns else rows


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the known input tables by name under its declared schema."""
    return read_declared(spark, table_path(root, name), DECLARED[name])


def read_landing(spark: SparkSession, root: str, log_name: str) -> DataFrame:
    """Scan a whole change log and add `_ingested_at`, the time this read started.

    Every file must have every declared column.
    """
    return read_landed(spark, root, log_name).withColumn("_ingested_at", F.current_timestamp())


def read_landed(
    spark: SparkSession, root: str, log_name: str, since: dt.datetime | None = None, until: dt.datetime | None = None
) -> DataFrame:
    """The rows of a change log that landed from `since` on and before `until`.

    Where the log is laid out by landing day, other days are not read at all.
    """
    schema = DECLARED[log_name]
    since, until = (t and t.astimezone(dt.timezone.utc) for t in (since, until))
    rows = spark.read.schema(schema).parquet(table_path(root, log_name))
    check_every_file(rows, schema, None if since is None else f"{since:%Y-%m-%d}")
    by_day = LANDED_ON in rows.columns
    if since is not None:
        rows = rows.where(F.col("landed_at") >= F.lit(since))
        rows = rows.where(F.col(LANDED_ON) >= F.lit(since.date())) if by_day else rows
    if until is not None:
        rows = rows.where(F.col("landed_at") < F.lit(until))
        rows = rows.where(F.col(LANDED_ON) <= F.lit(until.date())) if by_day else rows
    return rows.select(*schema.fieldNames())


def load_json(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Load JSON files holding arrays of records under a declared schema.

    Keys absent from the schema are ignored; missing keys read as NULL; text is
    kept byte for byte. Timestamps are ISO-8601 text with a zone.
    """
    return (
        spark.read.schema(schema)
        .option("multiLine", True)
        .option("mode", "FAILFAST")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX")
        .json(path)
    )


def read_if_stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    """The table at `path`, or None if nothing has been stored there yet."""
    try:
        return read_declared(spark, path, schema)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table at `path`, or no rows if nothing has been stored there yet."""
    found = read_if_stored(spark, path, schema)
    return spark.createDataFrame([], schema) if found is None else found


def append_landing(changes: DataFrame, path: str, schema: StructType) -> int:
    """Append a batch of changes in the entity's schema; an empty batch writes nothing.

    A change log that does not exist yet is laid out by landing day. Appending is not idempotent: landing the same batch twice lands its rows
    twice, which the current-state queries tolerate. Returns the rows appended.
    """
    batch = changes.to(schema)
    # Spark writes a schema-only file for an empty DataFrame, so check first
    # (a one-row probe), then count the rows during the write itself.
    if batch.isEmpty():
        return 0
    landed = Observation("landed")
    counted = batch.observe(landed, F.count(F.lit(1)).alias("rows"))
    if _by_landing_day(batch.sparkSession, path, schema):
        # The rows of a day meet in few files; adaptive execution splits a large day.
        dated = counted.withColumn(LANDED_ON, F.to_date("landed_at")).hint("rebalance", LANDED_ON)
        dated.write.mode("append").partitionBy(LANDED_ON).parquet(path)
    else:
        counted.write.mode("append").parquet(path)
    return int(landed.get["rows"])


def _by_landing_day(spark: SparkSession, path: str, schema: StructType) -> bool:
    try:
        return LANDED_ON in spark.read.parquet(path).columns
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return "landed_at" in schema.fieldNames()


def write_snapshot(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at `path` with `df` as a whole and return a scan of it.

    `path` must not be read by `df`'s own plan; callers write each new state to a
    fresh location.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_snapshots(tables: dict[str, tuple[DataFrame, str]]) -> dict[str, DataFrame]:
    """Write independent snapshots as concurrent Spark jobs; return a scan of each.

    The tables share no stage, so submitting them together lets the scheduler
    fill the cluster instead of running one small job after another.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(tables))) as pool:
        futures = {name: pool.submit(write_snapshot, df, path) for name, (df, path) in tables.items()}
        return {name: f.result() for name, f in futures.items()}
