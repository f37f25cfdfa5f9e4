"""Sharding a corpus into parts of equal bytes with a histogram sort.

Rows are ordered by the hash of their text, then by the hash of their id, so
equal texts lie together.  Splitters are found by counting: every round sums
the exact bytes in evenly spaced cells of the key ranges that still hold a
splitter and narrows each range to one cell, until a cell edge is close
enough to the wanted byte count.  Then the rows are exchanged once.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.llm.text import bind, materialize, whole_row

SHARDS = 16
TOLERANCE = 0.005
BITS = 8
FIRST_BITS = 12


@dataclass
class Splitter:
    """A boundary that is being narrowed: the cell it lies in, and what lies before that cell."""

    target: float
    group: int | None = None
    prefix: int = 0
    bits: int = 0
    bytes_before: int = 0
    rows_before: int = 0
    key: tuple[int, int] | None = None

    def settle(self, start: int) -> None:
        """Fix the boundary at an unsigned hash; past the last id of a group, the next text begins."""
        if self.group is None:
            self.key = (start, 0)
        else:
            group = self.group % (1 << 64)
            self.key = (group, start) if start < 1 << 64 else (group + 1, 0)


def _ordered(key: Column) -> Column:
    """A signed hash moved so that its unsigned bits ascend with its value."""
    return key.bitwiseXOR(F.lit(-(1 << 63)))


def _cells(rows: DataFrame, open_: list[Splitter], step: int) -> dict[tuple, list]:
    """Exact bytes and rows of every non-empty cell inside the open splitters' ranges."""
    bits = open_[0].bits
    ranges = sorted({(s.group, s.prefix) for s in open_}, key=str)
    active = rows.sparkSession.createDataFrame(ranges, "of_group long, prefix long")
    inner = open_[0].group is not None
    key = F.col("id_hash") if inner else F.col("text_hash")
    match = (F.shiftrightunsigned(key, 64 - bits) == F.col("prefix")) if bits else F.lit(True)
    if inner:
        match = match & (F.col("text_hash") == F.col("of_group"))
    # one range for each splitter at most, so the table is small whatever the corpus holds
    found = rows.join(F.broadcast(active), match) if bits or inner else rows.withColumn("of_group", F.lit(None).cast("long")).withColumn("prefix", F.lit(0).cast("long"))
    digit = F.shiftrightunsigned(key, 64 - bits - step).bitwiseAND((1 << step) - 1)
    sums = found.groupBy("of_group", "prefix", digit.alias("digit")).agg(
        F.sum("size").alias("bytes"), F.count("*").alias("n"), F.min("text_hash").alias("low"), F.max("text_hash").alias("high")
    )
    out: dict[tuple, list] = {}
    for r in sorted(sums.collect(), key=lambda r: r.digit):
        out.setdefault((r.of_group, r.prefix), []).append(r)
    return out


def find_splitters(rows: DataFrame, pieces: int, shards: int, tolerance: float) -> list[Splitter]:
    """Boundaries that cut (text_hash, id_hash, size) rows into ``pieces`` parts of near equal bytes.

    A boundary between different texts is taken where one meets the
    tolerance; only a group of equal texts too large for that is cut inside.
    """
    total = rows.agg(F.sum("size")).first()[0] or 0
    splitters = [Splitter(total * i / pieces) for i in range(1, pieces)]
    slack = tolerance * total / shards
    todo = [s for s in splitters if total]
    while todo:
        first = todo[0]
        same = [s for s in todo if (s.bits, s.group is None) == (first.bits, first.group is None)]
        step = min(FIRST_BITS if not first.bits else BITS, 64 - first.bits)
        cells = _cells(rows, same, step)
        for s in same:
            _narrow(s, cells[(s.group, s.prefix)], step, slack)
        todo = [s for s in todo if s.key is None]
    return sorted(splitters, key=lambda s: s.key or (0, 0))


def _narrow(s: Splitter, cells: list, step: int, slack: float) -> None:
    """Move a splitter into the cell where its target lies, or settle it on a close enough edge."""
    for i, c in enumerate(cells):
        if s.bytes_before + c.bytes >= s.target or i == len(cells) - 1:
            break
        s.bytes_before, s.rows_before = s.bytes_before + c.bytes, s.rows_before + c.n
    prefix, bits = (s.prefix << step) + c.digit, s.bits + step
    under, over = s.target - s.bytes_before, s.bytes_before + c.bytes - s.target
    done = c.n == 1 or bits == 64 and s.group is not None
    if min(under, over) <= slack or done:
        if over < under:
            s.bytes_before, s.rows_before, prefix = s.bytes_before + c.bytes, s.rows_before + c.n, prefix + 1
        s.settle(prefix << (64 - bits))
    elif s.group is None and c.low == c.high:
        s.group, s.prefix, s.bits = c.low, 0, 0
    else:
        s.prefix, s.bits = prefix, bits


def _signed(value: int) -> int:
    return value - (1 << 64) if value >= 1 << 63 else value


def shard_by_bytes(docs: DataFrame, shards: int = SHARDS, tolerance: float = TOLERANCE) -> DataFrame:
    """All rows and columns of ``docs`` with ``size``, ``shard`` and ``slot`` (replaced if present).

    Size is the text's UTF-8 bytes plus one, so null and empty texts count 1.
    Shard sizes differ from equal by ``tolerance`` of a shard or by one
    document.  Slots number a shard's rows from 0 without gaps.  Each shard is
    exchanged as several pieces, so its size is bounded by no single task.
    Equal texts share a shard unless their group is larger than the tolerance
    allows; rows that repeat both doc_id and text are never cut apart.  An
    empty table gives an empty result.
    """
    spark = docs.sparkSession
    keyed = docs.select(
        whole_row(docs, "size", "shard", "slot"),
        (F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1).alias("size"),
        F.xxhash64("text").alias("text_hash"),
        F.xxhash64("doc_id").alias("id_hash"),
    )
    rows = materialize(keyed.select("text_hash", "id_hash", "size"))
    per_shard = -(-int(spark.conf.get("spark.sql.shuffle.partitions")) // shards)
    splitters = find_splitters(rows, shards * per_shard, shards, tolerance)
    table = _pieces([s.key or (0, 0) for s in splitters])
    pieces = spark.createDataFrame(table, "cell int, first int, edges array<struct<a:long,b:long>>")
    starts = [0, *(s.rows_before for s in splitters)]
    offsets = F.lit([start - starts[i - i % per_shard] for i, start in enumerate(starts)] if splitters else [0])
    cell = F.shiftrightunsigned("text_hash", 64 - FIRST_BITS).cast("int")
    here = F.struct(_ordered(F.col("text_hash")).alias("a"), _ordered(F.col("id_hash")).alias("b"))
    passed = bind(here, lambda at: F.size(F.filter("edges", lambda edge: edge <= at)))
    placed = keyed.join(F.broadcast(pieces), cell == F.col("cell")).withColumn("piece", F.col("first") + passed)
    within = F.row_number().over(Window.partitionBy("piece").orderBy(_ordered(F.col("text_hash")), _ordered(F.col("id_hash")))) - 1
    placed = placed.withColumn("shard", F.floor(F.col("piece") / per_shard).cast("int"))
    placed = placed.withColumn("slot", (F.get(offsets, F.col("piece")) + within).cast("long"))
    return placed.select("row.*", "size", "shard", "slot")


def _pieces(keys: list[tuple[int, int]]) -> list[tuple]:
    """For each range of text hashes: the piece it begins in and the boundaries inside it."""
    table = []
    for cell in range(1 << FIRST_BITS):
        passed = bisect_right(keys, (cell << (64 - FIRST_BITS), 0))
        last = bisect_left(keys, ((cell + 1) << (64 - FIRST_BITS), 0))
        table.append((cell, passed, [(_signed(a ^ (1 << 63)), _signed(b ^ (1 << 63))) for a, b in keys[passed:last]]))
    return table
