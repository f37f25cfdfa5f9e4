"""Mixing sources to target weights by nested hash thresholds.

Each source gets a share of the corpus by weight; a source is repeated at
most ``max_repeats`` times, and what it cannot fill goes to the others by
weight.  A document is taken ``repeats`` whole times, and once more if its
hash lies below the source's threshold.  The threshold is found from sums of
tokens by source and hash bucket: the bucket in which the budget runs out is
refined, the rest is settled, and no rows are sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.llm.text import materialize, whole_row, word_count

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
BITS = 14
LEVELS = 3
BROADCAST_SOURCES = 100_000


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Target size per source from (source, source_size), one row per source.

    Sources in code-point order, null last, take the weights in turn.  A
    source is capped exactly if the common level that the weights would give
    it exceeds ``max_repeats`` times its size; ordered by that ratio, capped
    sources come first, so running sums decide all of them at once.
    """
    everything = Window.partitionBy()
    turn = F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), turn % len(weights))
    before = everything.orderBy("ratio", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = F.sum("source_size").over(everything) - F.coalesce(F.sum(F.when(F.col("capped"), F.col("cap"))).over(everything), F.lit(0.0))
    free = F.sum(F.when(~F.col("capped"), F.col("weight"))).over(everything)
    return (
        sizes.withColumn("weight", weight)
        .withColumn("cap", F.col("source_size") * float(max_repeats))
        .withColumn("ratio", F.col("cap") / F.col("weight"))
        .withColumn("capped", left / weight_left >= F.col("ratio"))
        .select("source", "source_size", F.when(F.col("capped"), F.col("cap")).otherwise(level * F.col("weight") / free).alias("target"))
    )


def _digit(level: int) -> Column:
    """The bits of the hash that the given level of refinement looks at."""
    return F.shiftrightunsigned("hash", 64 - BITS * (level + 1)).bitwiseAND((1 << BITS) - 1)


def mixing_plan(rows: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Per source: source_size, target, whole repeats and the hash threshold of the last, partial one.

    ``rows`` holds (source, size, hash).  After each level a source keeps the
    prefix of its boundary bucket and the budget left below it.
    """
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    plan = source_targets(sizes, weights, max_repeats)
    plan = plan.withColumn("repeats", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int"))
    plan = plan.withColumn("budget", F.col("target") - F.col("repeats") * F.col("source_size")).withColumn("prefix", F.lit(0).cast("long"))
    plan = materialize(plan)
    for level in range(LEVELS):
        inside = _with_plan(rows, plan.select("source", "prefix"))
        if level:
            inside = inside.where(F.shiftrightunsigned("hash", 64 - BITS * level) == F.col("prefix"))
        cells = inside.groupBy("source", _digit(level).alias("digit")).agg(F.sum("size").alias("cell"))
        upto = F.sum("cell").over(Window.partitionBy("source").orderBy("digit"))
        cells = cells.withColumn("upto", upto).join(plan.select(F.col("source").alias("of"), "budget"), F.col("source").eqNullSafe(F.col("of")))
        full = F.col("upto") <= F.col("budget")
        step = cells.groupBy("of").agg(
            F.coalesce(F.max(F.when(full, F.col("upto"))), F.lit(0)).alias("below"),
            F.min(F.when(~full, F.struct("digit", "upto", "budget"))).alias("open"),
        )
        # a source without an open bucket takes every document below the end of its range
        digit = F.coalesce("open.digit", F.lit((1 << BITS) - 1))
        if level == LEVELS - 1:  # a last bucket that brings the sum closer to the budget is taken too
            digit = digit + F.coalesce(F.col("open.upto") - F.col("open.budget") < F.col("open.budget") - F.col("below"), F.lit(False)).cast("int")
        plan = plan.join(step, F.col("source").eqNullSafe(F.col("of")), "left").select(
            "source",
            "source_size",
            "target",
            "repeats",
            (F.col("budget") - F.coalesce("below", F.lit(0))).alias("budget"),
            (F.col("prefix") * (1 << BITS) + digit).alias("prefix"),
        )
        plan = materialize(plan)
    return plan.select("source", "source_size", "target", "repeats", F.col("prefix").alias("threshold"))


def _with_plan(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Add a source's plan to its rows; a plan of bounded size is broadcast, so no source gathers in one task."""
    small = plan.limit(BROADCAST_SOURCES + 1).count() <= BROADCAST_SOURCES
    plan = plan.withColumnRenamed("source", "plan_source")
    return rows.join(F.broadcast(plan) if small else plan, F.col("source").eqNullSafe(F.col("plan_source"))).drop("plan_source")


def _times(max_repeats: int) -> Column:
    """How often a row with its source's plan is taken."""
    extra = F.shiftrightunsigned("hash", 64 - BITS * LEVELS) < F.col("threshold")
    return F.least(F.lit(max_repeats), F.col("repeats") + extra.cast("int"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """How often the mixture takes each document: (doc_id, size, source_size, target, repeats).

    Size is the number of words.  Documents without words have size 0 and
    change no sum.  Rows with equal doc_id and text share a hash, so they are
    taken alike.  Null sources form one source of their own.  Same input, same
    result.  An empty table gives an empty result.
    """
    rows = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("doc_id", "text").alias("hash"))
    rows = materialize(rows)
    taken = _with_plan(rows, mixing_plan(rows, weights, max_repeats))
    return taken.select("doc_id", "size", "source_size", "target", _times(max_repeats).alias("repeats"))


def take_mixture(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The mixed corpus: every document as many times as the mixture takes it, columns unchanged."""
    key = F.xxhash64("doc_id", "text").alias("hash")
    rows = materialize(docs.select("source", word_count(F.col("text")).alias("size"), key))
    taken = _with_plan(docs.select(whole_row(docs), "source", key), mixing_plan(rows, weights, max_repeats))
    copies = F.array_repeat(F.lit(0), _times(max_repeats))
    return taken.select("row", F.explode(copies).alias("copy")).select("row.*")
