"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from servicegrid.config import FEED_ID_PREFIXES, OPEN_STATUSES


def col(c: str | Column) -> Column:
    """A column from a name or an existing column."""
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: str | Column) -> Column:
    """Remove leading and trailing U+0020 spaces only (tabs and other blanks stay)."""
    return F.trim(col(c))


def utc_timestamp(text: str | Column) -> Column:
    """Parse ISO-8601 UTC text, `2026-05-01 07:55:07` or `2026-05-01T07:55:07Z`.

    A zone-less spelling is read as UTC whatever the session zone. NULL stays NULL;
    malformed text raises under ANSI mode rather than silently becoming NULL.
    """
    t = col(text)
    return F.when(t.endswith("Z"), t).otherwise(F.concat(t, F.lit("Z"))).cast("timestamp")


def iso_date(text: str | Column) -> Column:
    """Parse `YYYY-MM-DD` text as a date; NULL stays NULL."""
    return col(text).cast("date")


def ts_literal(value: str) -> Column:
    """A UTC timestamp literal such as the reporting instant."""
    return utc_timestamp(F.lit(value))


def is_in(c: str | Column, values: Iterable[str]) -> Column:
    """Exact membership; NULL is not a member (false, not NULL)."""
    return F.coalesce(col(c).isin(list(values)), F.lit(False))


def is_open(status: str | Column) -> Column:
    """Status is exactly OPEN, IN_PROGRESS or DISPATCHED."""
    return is_in(status, OPEN_STATUSES)


def is_feed_incident(incident_id: str | Column) -> Column:
    """The incident id comes from the live or streamed feed (case matters)."""
    c = col(incident_id)
    cond = c.startswith(FEED_ID_PREFIXES[0])
    for prefix in FEED_ID_PREFIXES[1:]:
        cond = cond | c.startswith(prefix)
    return F.coalesce(cond, F.lit(False))


def severity_rank(severity: str | Column) -> Column:
    """Urgency rank: P1, P2, P3 are 1, 2, 3; every other value, NULL included, is 4."""
    s = col(severity)
    return (
        F.when(s == "P1", 1).when(s == "P2", 2).when(s == "P3", 3).otherwise(4).cast("int")
    )


def priority_order(*tiebreak: Column) -> list[Column]:
    """Console priority: urgency rank, oldest opened first (NULL last), then tiebreaks."""
    return [
        severity_rank("severity").asc(),
        F.col("opened_at").asc_nulls_last(),
        *tiebreak,
    ]


def count_where(cond: Column) -> Column:
    """Number of rows where `cond` is true (NULL counts as false), as bigint."""
    return F.count_if(F.coalesce(cond, F.lit(False))).cast("long")


def nullif_empty(c: str | Column) -> Column:
    """NULL for empty text, else the value."""
    x = col(c)
    return F.when(x == "", F.lit(None)).otherwise(x)


def typed_null(dtype) -> Column:
    """A NULL literal of the given type."""
    return F.lit(None).cast(dtype)
