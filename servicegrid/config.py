"""Value domains, report defaults and session settings shared by every job.

All times in the data model are UTC instants. Jobs pin the session time zone to
UTC so that text parsing, calendar days and printed values never depend on the
machine a task happens to run on.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Reporting instant used when a job is not given one. It replaces the wall clock
# so that a rerun over the same data gives the same answer; pass `as_of`
# explicitly (or set the session option below) for a production run.
DEFAULT_AS_OF = "2026-06-05 12:00:00"
AS_OF_OPTION = "servicegrid.asOf"
DEFAULT_FIRST_DAY = "2026-01-01"  # where figures over time begin

# Value domains of the data model.
ACCOUNT_TIERS = ("RESIDENTIAL", "BUSINESS", "ENTERPRISE")
SEVERITIES = ("P1", "P2", "P3", "P4")
INCIDENT_STATUSES = ("OPEN", "IN_PROGRESS", "DISPATCHED", "RESOLVED", "CLOSED")
OPEN_STATUSES = ("OPEN", "IN_PROGRESS", "DISPATCHED")
ORDER_STATUSES = ("PENDING", "PROVISIONING", "ACTIVE", "CANCELLED")
TECHNICIAN_STATUSES = ("AVAILABLE", "DISPATCHED", "OFF_DUTY")
ASSIGNMENT_STATUSES = ("PROPOSED", "CONFIRMED", "COMPLETED", "CANCELLED")
ACTIVE_ASSIGNMENT_STATUSES = ("PROPOSED", "CONFIRMED")

# Incident ids minted by the live and streamed feeds start with these prefixes.
FEED_ID_PREFIXES = ("INC-L", "INC-S")

# Authors written by the pipeline, the console and the triage agent.
PIPELINE_AUTHOR = "dlt_pipeline"
CONSOLE_AUTHOR = "ops_console"
AGENT_AUTHOR = "incident_triage"

CHECKPOINT_DIR_OPTION = "spark.checkpoint.dir"


def resolve_as_of(spark: SparkSession, as_of: str | None = None) -> str:
    """The reporting instant: the argument, else the session option, else the default."""
    if as_of is not None:
        return as_of
    return spark.conf.get(AS_OF_OPTION, DEFAULT_AS_OF)


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the settings every job relies on: UTC session time and adaptive execution."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide scratch folder named by `spark.checkpoint.dir`.

    On a cluster this setting must name shared storage; jobs refuse to fall back
    to a machine-local folder there. A local-mode session without the setting
    gets a fresh temporary folder, which is then recorded in the session.
    """
    sc = spark.sparkContext
    configured = spark.conf.get(CHECKPOINT_DIR_OPTION, None) or sc.getCheckpointDir()
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_DIR_OPTION} is not set; jobs that store tables need a shared folder"
        )
    local = tempfile.mkdtemp(prefix="servicegrid-")
    spark.conf.set(CHECKPOINT_DIR_OPTION, local)
    sc.setCheckpointDir(local)
    return local


def run_dir(spark: SparkSession, job: str) -> str:
    """A new path for one run of `job` under the shared scratch folder."""
    return f"{shared_dir(spark)}/servicegrid/{job}-{uuid.uuid4().hex[:12]}"
