"""Item-to-item cosine similarity from factor vectors.

All-pairs similarity is quadratic in the catalogue, so it runs as a blocked
matrix product: items are hashed into ``B`` blocks, every item is sent to the
``B`` block pairs it belongs to, and each block pair is one task that
multiplies two small matrices with NumPy and keeps only the pairs that pass
the threshold.  The shuffle moves ``n * B`` vector rows, task memory is
bounded by the block size, and only surviving edges leave a task.  Every pair
of the catalogue is still compared: the answer is exact.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OFFLINE_THRESHOLD = 0.6
K_NEIGHBORS = 20
BLOCK_SIZE = 2048

EDGE_SCHEMA = "item_a int, item_b int, sim double"


def norm(features: Column) -> Column:
    """Euclidean norm of an array<double> column."""
    return F.sqrt(F.aggregate(features, F.lit(0.0), lambda acc, x: acc + x * x))


def all_finite(features: Column) -> Column:
    return F.forall(features, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))


def usable_vectors(factors: DataFrame, id_col: str) -> DataFrame:
    """``(id, features, norm)`` for vectors with only finite values and a nonzero norm."""
    v = factors.select(F.col(id_col).cast("int").alias("id"), F.col("features").cast("array<double>").alias("features"))
    v = v.where(all_finite(F.col("features"))).withColumn("norm", norm(F.col("features")))
    return v.where(F.col("norm") > 0)


def cosine(a: Column, b: Column) -> Column:
    """Cosine of two array<double> columns of equal length (plain column form)."""
    dot = F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)
    return dot / (norm(a) * norm(b))


def _block_pair_similarity(threshold: float, inclusive: bool, k: int | None):
    def run(key, pdf):
        bi, bj = int(key[0]), int(key[1])
        left = pdf[pdf["block"] == bi]
        right = pdf[pdf["block"] == bj]
        if left.empty or right.empty:
            return pd.DataFrame({"item_a": [], "item_b": [], "sim": []})
        a = np.vstack(left["features"].to_numpy())
        b = np.vstack(right["features"].to_numpy())
        if a.shape[1] != b.shape[1]:
            raise ValueError(f"factor vectors of different lengths: {a.shape[1]} and {b.shape[1]}")
        sims = (a @ b.T) / np.outer(left["norm"].to_numpy(), right["norm"].to_numpy())
        keep = sims >= threshold if inclusive else sims > threshold
        ids_a = left["id"].to_numpy()
        ids_b = right["id"].to_numpy()
        ia, ib = np.nonzero(keep)
        xa, xb, s = ids_a[ia], ids_b[ib], sims[ia, ib]
        distinct = xa != xb
        xa, xb, s = xa[distinct], xb[distinct], s[distinct]
        if bi != bj:
            xa, xb, s = np.concatenate([xa, xb]), np.concatenate([xb, xa]), np.concatenate([s, s])
        if k is not None:
            order = np.lexsort((xb, -s, xa))
            xa, xb, s = xa[order], xb[order], s[order]
            best = np.arange(len(xa)) - np.searchsorted(xa, xa) < k
            xa, xb, s = xa[best], xb[best], s[best]
        return pd.DataFrame({"item_a": xa.astype("int32"), "item_b": xb.astype("int32"), "sim": s.astype("float64")})

    return run


def blocks_for(n_items: int, block_size: int = BLOCK_SIZE) -> int:
    """Number of hash blocks so that a block holds about ``block_size`` items."""
    return max(1, math.ceil(n_items / block_size))


def item_similarity(
    vectors: DataFrame,
    threshold: float = OFFLINE_THRESHOLD,
    inclusive: bool = True,
    blocks: int | None = None,
    block_size: int = BLOCK_SIZE,
    k: int | None = None,
) -> DataFrame:
    """Directed edges ``(item_a, item_b, sim)`` of distinct items with sim past the threshold.

    ``vectors`` is the output of :func:`usable_vectors`.  Both directions of
    every pair appear, with the same value; there are no self pairs.  When
    ``blocks`` is not given it is derived from the item count (one small
    aggregate), which also checks that every vector has the same length.  With
    ``k``, a block pair gives only each item's ``k`` best edges, which is all
    that a later ranking of the top ``k`` needs.
    """
    if blocks is None:
        stats = vectors.agg(F.count("*").alias("n"), F.min(F.size("features")).alias("lo"), F.max(F.size("features")).alias("hi")).first()
        if stats["n"] and stats["lo"] != stats["hi"]:
            raise ValueError(f"factor vectors of different lengths: {stats['lo']} to {stats['hi']}")
        blocks = blocks_for(stats["n"] or 0, block_size)
    b = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    spread = vectors.withColumn("block", b).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    spread = spread.select(
        F.least("block", "other").alias("bi"), F.greatest("block", "other").alias("bj"), "block", "id", "features", "norm"
    )
    return spread.groupBy("bi", "bj").applyInPandas(_block_pair_similarity(threshold, inclusive, k), EDGE_SCHEMA)


def rank_neighbors(edges: DataFrame, k: int | None = K_NEIGHBORS) -> DataFrame:
    """``(item_id, rank, neighbor_id, sim)``: each item's edges by sim descending, ties to the smaller id.

    With ``k`` the ranking keeps the top ``k`` only; Spark then limits each
    item's rows before the shuffle (``WindowGroupLimit``).
    """
    w = Window.partitionBy("item_a").orderBy(F.col("sim").desc(), F.col("item_b").asc())
    ranked = edges.withColumn("rank", F.row_number().over(w))
    if k is not None:
        ranked = ranked.where(F.col("rank") <= k)
    return ranked.select(F.col("item_a").alias("item_id"), "rank", F.col("item_b").alias("neighbor_id"), "sim")


def filter_similarity(stored: DataFrame, threshold: float = 0.7, inclusive: bool = False) -> DataFrame:
    """Stored pairs that pass the online threshold (strict unless ``inclusive``)."""
    passed = F.col("sim") >= threshold if inclusive else F.col("sim") > threshold
    return stored.where(passed)
