"""Best-fit packing of token pieces into training sequences of a fixed length.

Documents are encoded, ended by a separator token, and cut into full-length pieces only
where they are longer than a sequence. Packing is hierarchical: each task packs
its pieces best-fit (longest first, into the fullest sequence that still has room), and
emits the sequences that are nearly full. Underfull ones travel up a tree as single
items and are packed again with those of other tasks, until the root is reached.

A task hands up its `carried` emptiest sequences, and no join is lost by leaving the others. After
best-fit at most one sequence of a task, or of a node of the tree, is half empty, and two
sequences can only be joined if one of them is. So a node joins at most `fan_in` such
sequences, each to the emptiest one with room. Over all levels that takes fewer sequences of any
task than it hands up, as long as `carried` is `fan_in` times the number of levels or more: the
ones left behind are fuller than some that were offered and not used.

Defined results: NULL text counts as empty and gives one piece, the separator.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tiktoken import Encoding

from servicegrid.llm.arrays import stored
from servicegrid.llm.bpe import byte_symbols

SEQUENCE_TOKENS = 1024
SEPARATOR_ID = 2
NEARLY_FULL = 0.995
CHUNK_PIECES = 200_000
CARRIED = 256
FAN_IN = 16


# The splitting rule of byte-level vocabularies without a pattern of their own.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_level_encoding(definition: str) -> Encoding:
    """A byte-level BPE file of the tokenizers library as a faster tiktoken encoding with the same ids."""
    data = json.loads(definition)
    model, splitter = data["model"], data["pre_tokenizer"]
    merged = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    plain = splitter["type"] == "ByteLevel" and splitter["use_regex"] and not splitter["add_prefix_space"]
    if not plain or data["normalizer"] or merged != sorted(merged):
        raise ValueError("only plain byte-level vocabularies with ids in merge order are supported")
    byte_of = {symbol: b for b, symbol in enumerate(byte_symbols())}
    added = {t["content"]: t["id"] for t in data["added_tokens"]}
    ranks = {bytes(map(byte_of.__getitem__, s)): i for s, i in model["vocab"].items() if s not in added}
    return Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)


def safe_encoder(encoding: Encoding) -> Callable[[str], np.ndarray]:
    """Token ids of any text; the splitting rule cannot pass over very long white space by itself.

    All of such a run but its last character is one word of the rule, so it is encoded apart.
    """

    def encode(text: str) -> np.ndarray:
        parts, done = [], 0
        for run in LONG_SPACE.finditer(text):
            end = run.end() - (run.end() < len(text))
            parts.append(encoding.encode_to_numpy(text[done : run.start()], allowed_special="all"))
            parts.append(np.array(encoding._encode_single_piece(text[run.start() : end]), np.uint32))
            done = end
        parts.append(encoding.encode_to_numpy(text[done:], allowed_special="all"))
        return np.concatenate(parts)

    return encode


def token_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS, separator_id: int = SEPARATOR_ID
) -> DataFrame:
    """(doc_id, piece, start, length, ids): pieces of each whole text with their tokens.

    `ids` holds little-endian unsigned 32-bit token ids. Of a document longer than
    `capacity` every piece is full but the first.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = safe_encoder(byte_level_encoding(definition.value))
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                rows: dict[str, list] = {k: [] for k in ("doc_id", "piece", "start", "length", "ids")}
                for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text")):
                    ids = np.append(encode(text.as_py() or ""), separator_id).astype("<u4")
                    head = len(ids) % capacity
                    starts = [*([0] if head else []), *range(head, len(ids), capacity)]
                    for piece, (start, end) in enumerate(zip(starts, [*starts[1:], len(ids)])):
                        values = (doc_id, piece, start, end - start, ids[start:end].tobytes())
                        for column, value in zip(rows.values(), values):
                            column.append(value)
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(rows[k], pa.int64()) for k in ("doc_id", "piece", "start", "length")), pa.array(rows["ids"], pa.binary())],
                    list(rows),
                )

    narrow = docs.selectExpr("cast(doc_id as long) doc_id", "text")
    return narrow.mapInArrow(pieces, "doc_id long, piece long, start long, length long, ids binary")


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best-fit decreasing: the bin and the offset of every item, and the fill of every bin."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    fills: list[int] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set if a bin has room for exactly r tokens
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen = capacity, len(fills)
            fills.append(0)
        bins[item], offsets[item] = chosen, fills[chosen]
        fills[chosen] += length
        left = room - length
        if left:
            by_room[left].append(chosen)
            rooms |= 1 << left
    return bins, offsets, np.array(fills, np.int64)


def _underfull(fills: np.ndarray, capacity: int, nearly_full: float, carried: int) -> np.ndarray:
    """Which bins go up the tree: the emptiest ones below the mark."""
    up = np.zeros(len(fills), bool)
    emptiest = np.argsort(fills, kind="stable")[:carried]
    up[emptiest] = fills[emptiest] < nearly_full * capacity
    return up


def pack(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    nearly_full: float = NEARLY_FULL,
    chunk_pieces: int = CHUNK_PIECES,
    carried: int = CARRIED,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """All columns of `pieces` with `sequence_id` and `offset`, its place there.

    `pieces` needs a long column `length` from 1 to `capacity`.
    """
    spark = pieces.sparkSession
    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.select(*columns).schema)

    def pack_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        base = TaskContext.get().partitionId() << 40

        def packed(table: pa.Table) -> pa.RecordBatch:
            nonlocal base
            bins, offsets, fills = best_fit(table.column("length").to_numpy(), capacity)
            up = _underfull(fills, capacity, nearly_full, carried)
            ids = bins + base
            base += len(fills)
            batch = table.combine_chunks().to_batches()[0]
            extra = [pa.array(ids), pa.array(offsets), pa.array(fills[bins]), pa.array(up[bins])]
            return pa.RecordBatch.from_arrays([*batch.columns, *extra], [*columns, "bin", "offset", "fill", "up"])

        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            waiting.append(batch)
            if sum(b.num_rows for b in waiting) >= chunk_pieces:
                yield packed(pa.Table.from_batches(waiting))
                waiting = []
        if sum(b.num_rows for b in waiting):
            yield packed(pa.Table.from_batches(waiting))

    # The bins are stored: ids given by a task must not change if a task runs again.
    level = stored(
        pieces.select(*columns).mapInArrow(pack_task, f"{schema}, bin long, offset long, fill long, up boolean"),
        "packing",
    )
    bins = (
        level.where("up").groupBy("bin").agg(F.first("fill").alias("fill"))
        .select(F.shiftright("bin", 40).alias("node"), F.col("fill"), F.array(F.struct("bin", F.lit(0).cast("long").alias("shift"))).alias("members"))
    )
    moved = _merge_up(bins, capacity, nearly_full, carried, fan_in)
    return (
        level.join(moved, "bin", "left")
        .withColumn("offset", F.col("offset") + F.coalesce("shift", F.lit(0)))
        .withColumn("sequence_id", F.coalesce("sequence_id", "bin"))
        .select(*columns, "sequence_id", "offset")
    )


def _merge_up(bins: DataFrame, capacity: int, nearly_full: float, carried: int, fan_in: int) -> DataFrame:
    """(bin, sequence_id, shift) of all bins that went up; one round for each level of the tree."""
    import pandas as pd

    def repack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["fill", "first"], ascending=[False, True], ignore_index=True)
        chosen, offsets, fills = best_fit(group["fill"].to_numpy(np.int64), capacity)
        up = _underfull(fills, capacity, nearly_full, carried)
        joined: list[list[dict]] = [[] for _ in fills]
        for members, target, offset in zip(group["members"], chosen, offsets):
            joined[target] += [{"bin": m["bin"], "shift": m["shift"] + int(offset)} for m in members]
        return pd.DataFrame({"node": group["node"].iloc[0], "fill": fills, "members": joined, "up": up})

    done: list[DataFrame] = []
    open_bins = bins
    while True:
        nodes = open_bins.agg(F.max("node")).first()[0]
        level = stored(
            open_bins.withColumn("node", F.floor(F.col("node") / fan_in))
            .withColumn("first", F.col("members")[0]["bin"])
            .groupBy("node")
            .applyInPandas(repack, "node long, fill long, members array<struct<bin:long,shift:long>>, up boolean"),
            "packing-level",
        )
        if nodes is None or nodes < fan_in:
            done.append(level)
            break
        done.append(level.where("not up"))
        open_bins = level.where("up").drop("up")
    united = done[0]
    for level in done[1:]:
        united = united.unionByName(level)
    return united.select(
        F.col("members")[0]["bin"].alias("sequence_id"), F.explode("members").alias("member")
    ).select("member.bin", "sequence_id", "member.shift")
