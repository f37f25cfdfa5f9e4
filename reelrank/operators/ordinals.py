"""Per-key running counts that stay exact and balanced under any key skew.

A window ``partitionBy(key).orderBy(...)`` puts every row of a key into one
task, so a key holding a third of all rows is a third of the job in one task.
``running_counts`` gives the same numbers as
``count(cond) over (partition by key order by ... rows between unbounded
preceding and 1 preceding)`` without that:

1. the rows are range partitioned on ``(key, order...)``; the order columns
   end in a unique tie-breaker, so the sampled bounds can cut inside a key and
   a hot key spreads over many contiguous *chunks* (one per partition);
2. a window over ``(key, chunk)`` counts within each chunk, so no window
   partition is larger than a shuffle partition;
3. only keys that are the smallest or largest key of some chunk can span
   chunks -- at most two per partition -- so the offsets that carry counts
   across chunks form a table bounded by the partition count, which is
   broadcast.

The chunked rows are checkpointed: chunk numbers come from the range
bounds, and every branch of the plan must see the same ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.session import checkpoint_root


def running_counts(
    df: DataFrame,
    key: str,
    order: list[str],
    flags: dict[str, Column],
    partitions: int | None = None,
) -> DataFrame:
    """``df`` plus one column per flag: earlier rows of the same key with that flag set.

    "Earlier" is by ``order`` ascending (nulls first), which must be a total
    order within a key.  ``partitions`` defaults to the session's shuffle
    partition count and bounds the largest chunk.
    """
    spark = df.sparkSession
    parts = int(partitions or spark.conf.get("spark.sql.shuffle.partitions"))
    hits = {name: F.coalesce(cond.cast("long"), F.lit(0)) for name, cond in flags.items()}

    ranged = df.repartitionByRange(parts, key, *order).withColumn("_chunk", F.spark_partition_id())
    w = Window.partitionBy(key, "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    checkpoint_root(spark)
    local = ranged.select(
        "*", *[F.coalesce(F.sum(h).over(w), F.lit(0)).alias(f"_in_{name}") for name, h in hits.items()]
    ).checkpoint(eager=True)

    ends = local.groupBy("_chunk").agg(F.min(key).alias("_lo"), F.max(key).alias("_hi"))
    edge_keys = ends.select(F.explode(F.array("_lo", "_hi")).alias(key)).distinct()
    spans = (
        local.join(F.broadcast(edge_keys), key, "left_semi")
        .groupBy(key, "_chunk")
        .agg(*[F.sum(h).alias(f"_tot_{name}") for name, h in hits.items()])
    )
    wc = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = spans.select(
        key, "_chunk", *[F.coalesce(F.sum(f"_tot_{name}").over(wc), F.lit(0)).alias(f"_off_{name}") for name in hits]
    )
    joined = local.join(F.broadcast(offsets), [key, "_chunk"], "left")
    return joined.select(
        *df.columns,
        *[(F.col(f"_in_{name}") + F.coalesce(F.col(f"_off_{name}"), F.lit(0))).alias(name) for name in hits],
    )
