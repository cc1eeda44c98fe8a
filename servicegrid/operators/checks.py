"""Data-quality checks that count and report, never drop or change rows.

Each check is a single aggregate pass per table (partial aggregation in the map
tasks, one tiny shuffle), reshaped into report rows with `unpivot`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from servicegrid.functions.columns import count_where
from servicegrid.operators.joins import keys_present


def rule_columns(rules: Mapping[str, str]) -> list[Column]:
    """Per rule, the number of rows where its SQL predicate holds (NULL fails)."""
    return [count_where(F.expr(pred)).alias(name) for name, pred in rules.items()]


def expectation_counts(df: DataFrame, table_name: str, rules: Mapping[str, str]) -> DataFrame:
    """One row per rule: `table_name, rule_name, passed, failed`, over every row of `df`."""
    names = list(rules)
    agg = df.agg(F.count(F.lit(1)).cast("long").alias("_rows"), *rule_columns(rules))
    long = agg.unpivot(["_rows"], names, "rule_name", "passed")
    return long.select(
        F.lit(table_name).alias("table_name"),
        "rule_name",
        F.col("passed").cast("long").alias("passed"),
        (F.col("_rows") - F.col("passed")).cast("long").alias("failed"),
    )


def null_counts(df: DataFrame, table_name: str, columns: Sequence[str]) -> DataFrame:
    """One row per column: how many rows hold NULL there, beside the table's row count."""
    columns = list(columns)
    agg = df.agg(
        F.count(F.lit(1)).cast("long").alias("_rows"),
        *[count_where(F.col(c).isNull()).alias(c) for c in columns],
    )
    long = agg.unpivot(["_rows"], columns, "column_name", "null_count")
    return long.select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        F.col("null_count").cast("long").alias("null_count"),
        F.col("_rows").alias("row_count"),
    )


def repeated_keys(df: DataFrame, table_name: str, keys: Sequence[str]) -> DataFrame:
    """Key values occurring more than once: `table_name, key_value, occurrences`.

    The key columns are joined with '|', a NULL part shown as empty text.
    """
    keys = list(keys)
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).cast("long").alias("occurrences"))
    return counted.where(F.col("occurrences") > 1).select(
        F.lit(table_name).alias("table_name"),
        F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys]).alias(
            "key_value"
        ),
        "occurrences",
    )


def orphan_rate(
    child: DataFrame,
    child_key: str,
    parent: DataFrame,
    parent_key: str,
    relationship: str,
    max_pct: float,
) -> DataFrame:
    """Share of non-NULL child keys that name no parent, as one report row.

    With no child keys the share is NULL, and so is `passed`.
    """
    keys = child.select(F.col(child_key).alias("_k")).where(F.col("_k").isNotNull())
    parents = parent.select(F.col(parent_key).alias("_k"))
    marked = keys_present(keys, parents, ["_k"], "_found")
    agg = marked.agg(
        F.count(F.lit(1)).cast("long").alias("child_keys"),
        count_where(~F.col("_found")).alias("orphans"),
    )
    pct = F.try_divide(F.col("orphans") * F.lit(100.0), F.col("child_keys").cast("double"))
    return agg.select(
        F.lit(relationship).alias("relationship"),
        "child_keys",
        "orphans",
        F.when(F.col("child_keys") == 0, F.lit(None).cast("double")).otherwise(pct).alias(
            "orphan_pct"
        ),
        (pct <= F.lit(max_pct)).alias("passed"),
    )


def row_count_parity(source: DataFrame, target: DataFrame, tolerance_pct: float) -> DataFrame:
    """Do two tables hold as many rows, within `tolerance_pct` percent of the source?"""
    tagged = source.select(F.lit(True).alias("_src")).unionByName(
        target.select(F.lit(False).alias("_src"))
    )
    both = tagged.agg(
        count_where(F.col("_src")).alias("source_rows"),
        count_where(~F.col("_src")).alias("target_rows"),
    )
    diff = F.when(
        F.col("source_rows") == 0, F.lit(None).cast("double")
    ).otherwise(
        F.abs(F.col("source_rows") - F.col("target_rows")) * F.lit(100.0)
        / F.col("source_rows").cast("double")
    )
    return both.select(
        "source_rows",
        "target_rows",
        diff.alias("diff_pct"),
        F.coalesce(diff <= F.lit(tolerance_pct), F.lit(False)).alias("within"),
    )
