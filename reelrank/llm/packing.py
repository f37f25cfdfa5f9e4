"""Packing documents into padded batches with optimal length buckets.

A global histogram of lengths is small however large the corpus is.  Dynamic
programming over it picks the bucket boundaries with the least padding; every
bucket then forms batches of as many documents as the token budget holds at
the bucket's padded length.
"""

from __future__ import annotations

import numpy as np

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.llm.text import materialize, word_count

BUCKETS = 16
TOKEN_BUDGET = 32_768
BATCHES_PER_GROUP = 32
EXACT_LENGTHS = 1024


def length_cell(length: Column) -> Column:
    """Histogram cell of a length: exact up to 1,024, then 128 cells for each doubling."""
    power = F.floor(F.log2(F.greatest(length, F.lit(1)).cast("double")))
    wide = EXACT_LENGTHS + (power - 10) * 128 + F.floor((length / F.pow(F.lit(2.0), power) - 1) * 128)
    return F.when(length < EXACT_LENGTHS, length).otherwise(wide).cast("int")


def optimal_boundaries(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> np.ndarray:
    """Padded lengths of at most ``buckets`` buckets that minimise the total padding.

    ``lengths`` ascend.  The cost of one bucket is its document count times
    its longest length; the sum of the lengths themselves is constant.
    """
    n, k = len(lengths), min(buckets, len(lengths))
    if not n:
        return lengths
    upto = np.concatenate(([0.0], np.cumsum(counts, dtype=float)))
    best = np.full((k + 1, n + 1), np.inf)
    best[:, 0] = 0
    back = np.zeros((k + 1, n + 1), int)
    for b in range(1, k + 1):
        for end in range(1, n + 1):
            cost = best[b - 1, :end] + (upto[end] - upto[:end]) * lengths[end - 1]
            back[b, end] = cost.argmin()
            best[b, end] = cost[back[b, end]]
    bounds, end = [], n
    for b in range(k, 0, -1):
        if not end:
            break
        bounds.append(lengths[end - 1])
        end = back[b, end]
    return np.array(bounds[::-1])


def pack_batches(docs: DataFrame, buckets: int = BUCKETS, token_budget: int = TOKEN_BUDGET, carry: tuple[str, ...] = ()) -> DataFrame:
    """Every row's batch: (doc_id, n_tokens, bucket, padded_length, batch_id, slot), and the columns to ``carry`` along.

    Length is the number of words.  A batch's documents times its padded
    length stay within ``token_budget``; a longer document has a batch of its
    own.  Null and empty texts have length 0 and share the shortest bucket.
    Repeated rows are packed each for itself.  Within a bucket, rows are dealt
    by hash to groups of about 32 batches, so no task holds a whole bucket and
    at most one batch of a group is partly filled.  An empty table gives an
    empty result.
    """
    rows = materialize(docs.select("doc_id", word_count(F.col("text")).alias("n_tokens"), *carry))
    cells = rows.groupBy(length_cell(F.col("n_tokens")).alias("cell")).agg(F.count("*").alias("n"), F.max("n_tokens").alias("longest"))
    found = cells.select("n", "longest").orderBy("longest").collect()  # a few thousand cells at most
    lengths, counts = np.array([r.longest for r in found], dtype=np.int64), np.array([r.n for r in found], dtype=np.int64)
    bounds = optimal_boundaries(lengths, counts, buckets)
    padded, bucket, group = F.lit(0), F.lit(0), F.lit(1)
    for i in range(len(bounds) - 1, -1, -1):
        inside = F.col("n_tokens") <= int(bounds[i])
        size = counts[(lengths <= bounds[i]) & (lengths > (bounds[i - 1] if i else -1))].sum()
        capacity = max(1, token_budget // max(1, int(bounds[i])))
        groups = max(1, round(int(size) / (capacity * BATCHES_PER_GROUP)))
        padded, bucket, group = (F.when(inside, F.lit(int(v))).otherwise(rest) for v, rest in ((bounds[i], padded), (i, bucket), (groups, group)))
    capacity = F.greatest(F.lit(1), F.floor(F.lit(token_budget) / F.greatest(F.col("padded_length"), F.lit(1)))).cast("int")
    place = F.row_number().over(Window.partitionBy("bucket", "_group").orderBy("_spread", "doc_id")) - 1
    # the stored rows keep their places, so this number is stable and tells repeated rows apart
    spread = F.xxhash64(F.monotonically_increasing_id())
    rows = rows.select("doc_id", *carry, "n_tokens", bucket.alias("bucket"), padded.cast("long").alias("padded_length"), spread.alias("_spread"), group.alias("_groups"))
    rows = rows.withColumn("_group", F.pmod(F.xxhash64("_spread"), F.col("_groups")))
    rows = rows.withColumn("_place", place).withColumn("_capacity", capacity)
    batch = F.concat_ws("-", "bucket", "_group", F.floor(F.col("_place") / F.col("_capacity")))
    return rows.select("doc_id", "n_tokens", "bucket", "padded_length", batch.alias("batch_id"), (F.col("_place") % F.col("_capacity")).alias("slot"), *carry)
