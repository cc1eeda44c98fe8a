"""Document fingerprints that tell how much two versions of a text differ.

A text is cut into paragraphs, and the set of their 64-bit digests goes into an
invertible Bloom lookup table: every digest is added to one cell in each of three rows,
and a cell keeps a count, the XOR of its digests and the XOR of their checksums. Subtracting the
tables of two versions cancels what they share. Peeling then takes out digests that are
alone in a cell, one by one, until the table is empty and all differing digests are known.

A paragraph is a line; a long one is divided at the ends of sentences. Long documents use many
small tables, picked by the leading bits of the digest, so peeling stays linear in their
length. The tables are sized for versions that share most of their text, and the fingerprint
holds them: `likeness` compares two stored fingerprints without the texts. Where the texts are
at hand, a table that cannot be emptied is built again at twice the width; tables that fail at
every width are compared digest by digest. Everything is built-in SQL functions on single rows.

Defined results: NULL text counts as empty; two texts without paragraphs are alike (1.0), one
without paragraphs and one with some are not (0.0).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from servicegrid.llm.arrays import unused

# A line, or 128 characters of it and what is left of the sentence.
PARAGRAPH = r"[^\n]{128}[^.!?。！？\n]{0,256}[.!?。！？]*|[^\n]+"
DIGESTS_PER_TABLE = 6
WIDTH_BITS = (2, 3, 4)  # cells in a row, as a power of two, at the first try and the next ones
CELLS = 3 << WIDTH_BITS[0]  # of a table in a fingerprint
CELL_BYTES = 13  # count, digests and checksums
MAX_BLOCKS = 1_000_000
BLOCK_ROWS = 5_000
COARSE_BLOCKS = 100


def _let(name: str, value: str, body: str) -> str:
    """SQL for `body` with `name` bound to `value`, which is computed once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _place(digest: str, row: int, bits: int) -> str:
    """Cell of a digest in one of the three rows, from 0."""
    return f"cast(shiftrightunsigned({digest}, {row * bits}) & {(1 << bits) - 1} as int)"


def _check(digest: str) -> str:
    return f"(xxhash64({digest}) & 4294967295L)"


def _table(digests: str, bits: int) -> str:
    """The cells of a digest set, row after row."""
    cell = f"named_struct('n', s.n + 1, 'keys', s.keys ^ d, 'checks', s.checks ^ {_check('d')})"
    rows = (
        f"""transform(sequence(0, {(1 << bits) - 1}), i -> aggregate(filter({digests}, d -> {_place('d', row, bits)} = i),
            named_struct('n', 0, 'keys', 0L, 'checks', 0L), (s, d) -> {cell}))"""
        for row in range(3)
    )
    return f"concat({', '.join(rows)})"


def _subtract(a: str, b: str) -> str:
    return f"named_struct('n', {a}.n - {b}.n, 'keys', {a}.keys ^ {b}.keys, 'checks', {a}.checks ^ {b}.checks)"


def _peeled(left: str, right: str, bits: int) -> str:
    """The digests that differ between two tables, or NULL if peeling gets stuck."""
    difference = f"zip_with({left}, {right}, (x, y) -> {_subtract('x', 'y')})"
    alone = f"filter(s.cells, c -> abs(c.n) = 1 and c.checks = {_check('c.keys')})"
    cells = "s.cells"
    for row in range(3):  # take the digest out of its cell in each row
        at = f"({row << bits} + {_place('p[0].keys', row, bits)})"
        taken = f"array({_subtract(f'c{row}[{at}]', 'p[0]')})"
        parts = f"concat(slice(c{row}, 1, {at}), {taken}, slice(c{row}, {at} + 2, {3 << bits}))"
        cells = _let(f"c{row}", cells, parts)
    taken = f"named_struct('cells', {cells}, 'found', concat(s.found, array(p[0].keys)))"
    # A table gives up at most as many digests as it has cells.
    return f"""aggregate(
        sequence(1, {3 << bits}), named_struct('cells', {difference}, 'found', cast(array() as array<bigint>)),
        (s, k) -> {_let("p", alone, f"if(size(p) = 0, s, {taken})")},
        s -> if(forall(s.cells, c -> c.n = 0 and c.keys = 0), s.found, null))"""


def paragraph_digests(text: Column) -> Column:
    """The set of digests of the paragraphs of a text, without the spaces around them."""
    paragraphs = F.transform(F.regexp_extract_all(text, F.lit(PARAGRAPH), F.lit(0)), lambda p: F.trim(p))
    return F.array_distinct(F.transform(F.filter(paragraphs, lambda p: p != ""), lambda p: F.xxhash64(p)))


def _dealt(digests: str, bits: str) -> str:
    """Digests by table: an array for each value of the leading `bits` bits, cut in two steps to stay fast."""
    upper = f"({bits} div 2)"
    inner = f"""transform(sequence(0, cast(shiftleft(1, {bits} - {upper}) - 1 as int)), b -> filter(g, d ->
        (shiftrightunsigned(shiftrightunsigned(d, 1), 63 - {bits}) & (shiftleft(1, {bits} - {upper}) - 1)) = b))"""
    outer = f"filter({digests}, d -> shiftrightunsigned(shiftrightunsigned(d, 1), 63 - {upper}) = a)"
    return f"flatten(transform(sequence(0, cast(shiftleft(1, {upper}) - 1 as int)), a -> {_let('g', outer, inner)}))"


def table_bits(digests: Column) -> Column:
    """Leading bits that pick the table, for a set of so many digests."""
    return F.ceil(F.log2(F.greatest(F.size(digests) / DIGESTS_PER_TABLE, F.lit(1.0)))).cast("int")


def sketch(digests: str, bits: str) -> str:
    """SQL for the tables of a digest set, each beside the digests it holds."""
    return f"transform({_dealt(digests, bits)}, t -> named_struct('digests', t, 'cells', {_table('t', WIDTH_BITS[0])}))"


def fingerprint(tables: str) -> Column:
    """The cells of a sketch as text."""
    cell = "concat(lpad(hex(c.n), 2, '0'), lpad(hex(c.keys), 16, '0'), lpad(hex(c.checks), 8, '0'))"
    return F.expr(f"base64(unhex(array_join(transform({tables}, t -> array_join(transform(t.cells, c -> {cell}), '')), '')))")


def differing(left: str, right: str) -> Column:
    """The digests that only one of two sketches of the same size has, by subtracting and peeling."""
    x, y = "x.digests", "y.digests"
    tries = [_peeled("x.cells", "y.cells", WIDTH_BITS[0])]
    tries += [_peeled(_table(x, bits), _table(y, bits), bits) for bits in WIDTH_BITS[1:]]
    tries.append(f"concat(array_except({x}, {y}), array_except({y}, {x}))")
    return F.expr(f"flatten(zip_with({left}, {right}, (x, y) -> coalesce({', '.join(tries)})))")


def _shared(both: Column, apart: Column) -> Column:
    """Shared digests over all digests, from the sizes of two sets together and of their difference."""
    return F.when(both == 0, 1.0).otherwise((both - apart) / (both + apart))


def likeness(df: DataFrame, left: str, right: str, name: str = "likeness") -> DataFrame:
    """Add the likeness (0 to 1) of two fingerprint columns, or NULL where they differ too much to tell.

    The larger fingerprint is first brought to the size of the smaller: neighbouring tables add up.
    """
    cells, count, apart = unused(df, "cells", "count", "apart")
    number = "cast(conv(hex(substr({0}, {1}, {2})), 16, -10) as bigint)"
    out = df
    for side, column in enumerate((left, right)):
        at = f"i * {CELL_BYTES} + "
        cell = ", ".join((
            f"'n', cast({number.format('b', at + '1', 1)} as int)", f"'keys', {number.format('b', at + '2', 8)}",
            f"'checks', {number.format('b', at + '10', 4)}",
        ))
        parsed = f"transform(sequence(0, length(b) div {CELL_BYTES} - 1), i -> named_struct({cell}))"
        out = out.withColumn(f"{cells}{side}", F.expr(_let("b", f"unbase64({column})", parsed)))
    out = out.withColumn(count, F.expr(f"cast(least(size({cells}0), size({cells}1)) div {CELLS} as int)"))
    tables = []
    for side in (0, 1):
        flat = f"{cells}{side}"
        merged = "named_struct('n', s.n + c.n, 'keys', s.keys ^ c.keys, 'checks', s.checks ^ c.checks)"
        ratio = f"cast(size({flat}) div ({count} * {CELLS}) as int)"
        same_place = f"transform(sequence(0, {ratio} - 1), j -> {flat}[(t * {ratio} + j) * {CELLS} + i])"
        tables.append(f"""transform(sequence(0, {count} - 1), t -> transform(sequence(0, {CELLS - 1}), i ->
            aggregate({same_place}, named_struct('n', 0, 'keys', 0L, 'checks', 0L), (s, c) -> {merged})))""")
    peeled = f"zip_with({tables[0]}, {tables[1]}, (x, y) -> size({_peeled('x', 'y', WIDTH_BITS[0])}))"
    # The size of NULL is NULL or -1, depending on the session.
    total = "aggregate({0}, 0, (n, m) -> n + if(m < 0, null, m))"
    row = f"filter({{0}}, (c, i) -> i % {CELLS} < {CELLS // 3})"  # every digest is once in each row
    both = " + ".join(f"aggregate({row.format(f'{cells}{side}')}, 0, (n, c) -> n + c.n)" for side in (0, 1))
    out = out.withColumn(apart, F.expr(total.format(peeled)))
    return out.withColumn(name, F.when(F.col(apart).isNotNull(), _shared(F.expr(both), F.col(apart)))).drop(
        f"{cells}0", f"{cells}1", count, apart
    )


def with_next(docs: DataFrame) -> DataFrame:
    """(doc_id, text, next_text): each document beside the one with the next lower id; the last one beside the first.

    Ids are cut into blocks of consecutive ids, at most `MAX_BLOCKS`, and the first document of each
    block is also sent to the block before it, so texts are shuffled once.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    steps = [i / COARSE_BLOCKS for i in range(COARSE_BLOCKS + 1)]
    count, cuts = texts.agg(F.count(F.lit(1)), F.percentile_approx("doc_id", steps, 10_000)).first()
    cuts = sorted(set(cuts or [0]))
    fine = max(1, min(MAX_BLOCKS, count // BLOCK_ROWS) // len(cuts))
    edges = F.array(*(F.lit(int(c)).cast("long") for c in [*cuts, cuts[-1] + 1]))
    coarse = F.greatest(F.size(F.filter(edges, lambda c: c <= F.col("doc_id"))), F.lit(1))
    low, high = F.element_at(edges, coarse), F.element_at(edges, F.least(coarse + 1, F.size(edges)))
    within = F.floor((F.col("doc_id") - low) * float(fine) / F.greatest(high - low, F.lit(1)))
    block = coarse * fine + F.least(F.greatest(within, F.lit(0)), F.lit(fine - 1))
    placed = texts.withColumn("block", block.cast("long"))

    heads = placed.groupBy("block").agg(F.max("doc_id").alias("head"))
    order = Window.orderBy("block")
    # One row for each block.
    heads = heads.select(
        "block", "head",
        F.coalesce(F.lead("block").over(order), F.min("block").over(Window.partitionBy())).alias("before"),
    )
    places = F.when(
        F.col("doc_id") == F.col("head"),
        F.array(F.struct(F.col("block"), F.lit(0).alias("guest")), F.struct(F.col("before").alias("block"), F.lit(1).alias("guest"))),
    ).otherwise(F.array(F.struct(F.col("block"), F.lit(0).alias("guest"))))
    dealt = placed.join(F.broadcast(heads), "block").select("doc_id", "text", F.explode(places).alias("at"))
    line = Window.partitionBy("at.block").orderBy("at.guest", F.desc("doc_id"))
    return dealt.withColumn("next_text", F.lead("text").over(line)).where("at.guest = 0").select("doc_id", "text", "next_text")


def compare_versions(versions: DataFrame, text: str, others: dict[str, str]) -> DataFrame:
    """Add `fingerprint` of column `text` and, for each name in `others`, how that column's text compares.

    The new columns are `<name>_fingerprint`, `<name>_apart`, the digests of the paragraphs that only
    one of the two texts has, and `near_<name>`: shared paragraphs over all paragraphs, 0 to 1.
    """
    own, other = unused(versions, "own", "other")

    def sketched(df: DataFrame, column: str, name: str) -> DataFrame:
        return (
            df.withColumn(name, paragraph_digests(F.coalesce(column, F.lit(""))))
            .withColumn(f"{name}_bits", table_bits(F.col(name)))
            .withColumn(f"{name}_sketch", F.expr(sketch(name, f"{name}_bits")))
        )

    out = sketched(versions, text, own).withColumn("fingerprint", fingerprint(f"{own}_sketch"))
    for name, column in others.items():
        out = sketched(out, column, other).withColumn(f"{name}_fingerprint", fingerprint(f"{other}_sketch"))
        # Sets of unlike sizes are compared at the size of the larger one.
        common = f"greatest({own}_bits, {other}_bits)"
        for side in (own, other):
            same = f"if({side}_bits = {common}, {side}_sketch, {sketch(side, common)})"
            out = out.withColumn(f"{side}_common", F.expr(same))
        both = F.size(own) + F.size(other)
        out = (
            out.withColumn(f"{name}_apart", differing(f"{own}_common", f"{other}_common"))
            .withColumn(f"near_{name}", _shared(both, F.size(f"{name}_apart")))
            .drop(other, f"{other}_bits", f"{other}_sketch", f"{own}_common", f"{other}_common")
        )
    return out.drop(own, f"{own}_bits", f"{own}_sketch")
