"""Balanced shards by k-d tree partitioning over document metadata.

A node of the tree covers a box of metadata. It is split at the weighted median of its
widest dimension (widths are relative to the whole corpus), weights being sizes in bytes, until
every leaf holds the target size. All nodes of a level are split together. Medians come
from histograms: one distributed count of bytes per bin, then a finer one inside the bin
where the median lies, so no values are gathered.

Metadata derives from the text alone. Equal texts therefore share a leaf, unless their group
is so large that keeping it whole would unbalance a split by more than `tolerance`; then
a hash of the id orders its rows, and the median is sought among them.

Defined results: NULL text has size 1 like the empty one. A table smaller than the
target is one shard; empty tables give no rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from servicegrid.llm.arrays import stored

BINS = 512
TOLERANCE = 0.01
KEY_BITS = 52  # dimensions are scaled to 20 bits; 32 bits of a text checksum order equal values
FRACTIONS = 1 << 40  # hash values that order rows of equal keys
NUMBERING_ROWS = 100_000


def document_metadata(docs: DataFrame) -> DataFrame:
    """(doc_id, size, text_crc32, dimensions...): what the tree sees of each document."""
    text = F.coalesce("text", F.lit(""))
    size = F.octet_length(text).cast("long") + 1
    letters = F.char_length(text)
    words = F.regexp_count(text, F.lit("\\s+")) + 1
    return docs.select(
        F.col("doc_id").cast("long"), size.alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.log2(size).alias("log_size"), (letters / words).alias("word_length"),
        (F.octet_length(text) / F.greatest(letters, F.lit(1))).alias("bytes_per_char"),
    )


def kd_shards(
    rows: DataFrame, dimensions: Sequence[str], target_bytes: int,
    id_col: str = "doc_id", size_col: str = "size", tie_col: str = "text_crc32", tolerance: float = TOLERANCE,
) -> DataFrame:
    """`rows` with `shard`, numbered from 0: leaves of about `target_bytes` each.

    `tie_col` is an unsigned 32-bit number that orders rows of equal dimensions.
    """
    ranges = rows.agg(
        F.sum(size_col).alias("total"), *(f(d).alias(f"{f.__name__}_{d}") for d in dimensions for f in (F.min, F.max))
    ).first()
    total = ranges["total"] or 0
    # Every node knows how many leaves it will have, so odd numbers of shards work too.
    leaves = {0: max(1, -(-total // target_bytes))}
    keys = [_key(d, ranges[f"min_{d}"], ranges[f"max_{d}"], tie_col).alias(f"_key_{d}") for d in dimensions]
    nodes = rows.select("*", *keys, F.lit(0).cast("long").alias("_node"))
    while any(n > 1 for n in leaves.values()):
        splits = _medians(nodes, dimensions, leaves, id_col, size_col, tolerance)
        nodes = nodes.withColumn("_node", _child(splits, id_col))
        leaves = {
            child: part
            for node, n in leaves.items()
            for child, part in ([(2 * node, n // 2), (2 * node + 1, n - n // 2)] if node in splits else [(2 * node, 1)])
        }
    numbers = {node: shard for shard, node in enumerate(sorted(leaves))}
    shard = F.element_at(F.create_map(*(F.lit(int(x)) for pair in numbers.items() for x in pair)), F.col("_node").cast("int"))
    return nodes.select(*rows.columns, shard.cast("int").alias("shard"))


def _key(dimension: str, low: float | None, high: float | None, tie_col: str) -> Column:
    """One whole number that orders rows by the dimension, then by the tie column."""
    width = (high - low) if low is not None and high > low else 1.0
    place = F.coalesce((F.col(dimension) - F.lit(low or 0.0)) / width, F.lit(0.0))
    return F.shiftleft(F.floor(place * ((1 << 20) - 1)).cast("long"), 32) + F.col(tie_col)


def _fraction(id_col: str) -> Column:
    return F.pmod(F.xxhash64(id_col), F.lit(FRACTIONS))


def _medians(
    nodes: DataFrame, dimensions: Sequence[str], leaves: dict[int, int], id_col: str, size_col: str, tolerance: float
) -> dict[int, tuple[str, int, int]]:
    """For each node to split: (key column, key, fraction): rows below the key go left, and those at it with a hash below the fraction."""
    wide = nodes.groupBy("_node").agg(
        F.sum(size_col).alias("bytes"),
        *(f(f"_key_{d}").alias(f"{f.__name__}_{d}") for d in dimensions for f in (F.min, F.max)),
    ).collect()  # one row for each node, at most as many as shards
    search: dict[int, dict] = {}
    for row in wide:
        if leaves[row["_node"]] > 1:
            d = max(dimensions, key=lambda d: row[f"max_{d}"] - row[f"min_{d}"])
            n = leaves[row["_node"]]
            search[row["_node"]] = {
                "key": f"_key_{d}", "low": row[f"min_{d}"], "high": row[f"max_{d}"], "bytes": row["bytes"],
                "wanted": row["bytes"] * (n // 2) / n, "below": 0, "at": None,
            }
    found: dict[int, tuple[str, int, int]] = {}
    while search:
        bin_of = F.lit(None).cast("long")
        for node, s in search.items():
            s["width"] = max(1, -(-(s["high"] - s["low"] + 1) // BINS))
            inside, value = F.col("_node") == node, F.col(s["key"])
            if s["at"] is not None:  # the median lies among the rows of this key
                inside, value = inside & (value == s["at"]), _fraction(id_col)
            place = F.floor((value - s["low"]) / F.lit(s["width"])).cast("long")
            bin_of = F.when(inside & value.between(s["low"], s["high"]), place).otherwise(bin_of)
        counted = (
            nodes.withColumn("_bin", bin_of).where("_bin is not null").groupBy("_node", "_bin").agg(F.sum(size_col).alias("bytes"))
        ).collect()  # at most BINS rows for each node
        for node, s in list(search.items()):
            below = s["below"]
            for b, size in sorted((r["_bin"], r["bytes"]) for r in counted if r["_node"] == node):
                if below + size >= s["wanted"]:
                    break
                below += size
            first = s["low"] + b * s["width"]
            missing = s["wanted"] - below
            off = min(missing, size - missing)
            if s["at"] is None and s["width"] == 1 and off > tolerance * s["bytes"]:
                s.update(at=first, low=0, high=FRACTIONS - 1, below=below)
            elif off <= tolerance * s["bytes"] / 4 or s["width"] == 1:
                cut = first + (s["width"] if size - missing < missing else 0)
                found[node] = (s["key"], cut, 0) if s["at"] is None else (s["key"], s["at"], cut)
                del search[node]
            else:
                s.update(low=first, high=min(s["high"], first + s["width"] - 1), below=below)
    return found


def _child(splits: dict[int, tuple[str, int, int]], id_col: str) -> Column:
    right = F.lit(0)
    for node, (key, value, fraction) in splits.items():
        left = (F.col(key) < value) | ((F.col(key) == value) & (_fraction(id_col) < fraction))
        right = F.when(F.col("_node") == node, F.when(left, 0).otherwise(1)).otherwise(right)
    return F.col("_node") * 2 + right


def numbered(rows: DataFrame, group: str, id_col: str = "doc_id", slot_col: str = "slot") -> DataFrame:
    """Number the rows of each group from 0 without gaps, in many tasks however few the groups are."""
    blocks = max(1, rows.count() // NUMBERING_ROWS)
    block = F.pmod(F.xxhash64(id_col, F.lit(7)), F.lit(blocks))
    sizes = rows.groupBy(group, block.alias("_block")).agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(group, "_block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy(group, "_block").orderBy(id_col)) - 1
    return (
        rows.withColumn("_block", block).withColumn("_place", place).join(starts, [group, "_block"])
        .withColumn(slot_col, (F.col("_start") + F.col("_place")).cast("long"))
        .drop("_block", "_place", "_start")
    )


def shard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) with shards of nearly equal bytes."""
    metadata = stored(document_metadata(docs), "metadata")
    total = metadata.agg(F.sum("size")).first()[0] or 1
    placed = kd_shards(metadata, ["log_size", "word_length", "bytes_per_char"], -(-total // shards))
    return numbered(placed.select("doc_id", "size", "text_crc32", "shard"), "shard")
