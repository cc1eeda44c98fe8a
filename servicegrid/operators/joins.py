"""Join shapes that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def left_join_fanout(
    one: DataFrame,
    many: DataFrame,
    on: Sequence[str],
    many_keys: DataFrame | None = None,
) -> DataFrame:
    """`one LEFT JOIN many USING (on)`, where `one` has at most one row per key.

    Written as an inner join in which `many` is the streamed side, plus the rows
    of `one` whose key `many` lacks. A key that fans out to millions of rows in
    `many` then sits on the side adaptive execution can split into several tasks
    (the single matching row of `one` is copied to each), and the anti join only
    sees one row per key of `many` because the distinct keys are reduced in the
    map tasks first. A plain left outer join would buffer all of the hot key's
    rows in one task.

    Both branches read `one` through the same non-NULL-key filter, so Spark
    computes it once and reuses the shuffle; rows of `one` with a NULL key
    (which match nothing) pass through a third branch that shuffles nothing.
    `many_keys`, if given, is a cheaper plan with the same keys as `many`.
    """
    on = list(on)
    extra = [f for f in many.schema.fields if f.name not in on]
    some_key = F.lit(True)
    for k in on:
        some_key = some_key & F.col(k).isNotNull()
    keyed = one.where(some_key)
    matched = many.join(keyed, on, "inner")
    present = (many_keys if many_keys is not None else many).select(*on).distinct()
    pad = [F.lit(None).cast(f.dataType).alias(f.name) for f in extra]
    unmatched = keyed.join(present, on, "left_anti").select(*one.columns, *pad)
    keyless = one.where(~some_key).select(*one.columns, *pad)
    cols = one.columns + [f.name for f in extra]
    return (
        matched.select(*cols)
        .unionByName(unmatched.select(*cols))
        .unionByName(keyless.select(*cols))
    )


def keys_present(child: DataFrame, parent_keys: DataFrame, on: Sequence[str], flag: str) -> DataFrame:
    """Add a boolean `flag`: does the child's key occur among `parent_keys`?

    The parent keys are made distinct first, so the child keeps its row count.
    """
    on = list(on)
    marked = parent_keys.select(*on).distinct().withColumn(flag, F.lit(True))
    return child.join(marked, on, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
