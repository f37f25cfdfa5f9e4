"""Approximate nearest neighbours by random-hyperplane hashing (SimHash banding).

For catalogues too large for the exact all-pairs job: each unit vector gets
``bands * bits`` sign bits from random hyperplanes; every band of ``bits``
bits is a bucket key.  Two vectors at angle θ share a band with probability
``(1 - θ/π) ** bits``, so similar items meet in at least one of the ``bands``
buckets with high probability while most dissimilar pairs never meet.

Each bucket (or, for a big bucket, each pair of its sub-blocks) is one group
of ``applyInPandas``: it computes the exact cosine of the pairs inside, keeps
those past the threshold and, per item, only its best ``k`` -- so the
shuffle after the buckets carries at most ``k`` rows per item and group.  A
final window keeps the best ``k`` overall.
Returned similarities are exact; only recall is approximate.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.operators.similarity import K_NEIGHBORS, OFFLINE_THRESHOLD, rank_neighbors

# Most items of one bucket compared in one group; larger buckets are split.
BLOCK = 2048


def _hyperplanes(dims: int, bands: int, bits: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).standard_normal((dims, bands * bits))


def _signatures(planes: np.ndarray, bands: int, bits: int):
    weights = (1 << np.arange(bits)).astype(np.int64)

    def run(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.vstack(pdf["features"].to_numpy())
            signs = (x @ planes) > 0
            keys = (signs.reshape(len(pdf), bands, bits) * weights).sum(axis=2)
            yield pd.DataFrame(
                {
                    "id": np.repeat(pdf["id"].to_numpy(), bands),
                    "band": np.tile(np.arange(bands, dtype=np.int32), len(pdf)),
                    "bucket": keys.reshape(-1).astype(np.int64),
                    "features": np.repeat(pdf["features"].to_numpy(), bands),
                    "norm": np.repeat(pdf["norm"].to_numpy(), bands),
                }
            )

    return run


def _best(ids_a, xa, na, ids_b, xb, nb, threshold: float, k: int, same: bool) -> pd.DataFrame:
    """Per row of ``a``, its best ``k`` rows of ``b`` with cosine at or above the threshold."""
    sims = (xa @ xb.T) / np.outer(na, nb)
    if same:
        np.fill_diagonal(sims, -np.inf)
    sims[sims < threshold] = -np.inf
    take = min(k, sims.shape[1])
    idx = np.argpartition(-sims, take - 1, axis=1)[:, :take]
    best = np.take_along_axis(sims, idx, axis=1)
    ok = np.isfinite(best)
    a = np.repeat(ids_a, take).reshape(-1, take)[ok]
    return pd.DataFrame({"item_a": a.astype("int32"), "item_b": ids_b[idx][ok].astype("int32"), "sim": best[ok]})


def _block_pair_top_k(threshold: float, k: int):
    def run(key, pdf):
        lo, hi = int(key[2]), int(key[3])
        left = pdf[pdf["sub"] == lo]
        right = left if lo == hi else pdf[pdf["sub"] == hi]
        if left.empty or right.empty or (lo == hi and len(left) < 2):
            return pd.DataFrame({"item_a": pd.Series([], dtype="int32"), "item_b": pd.Series([], dtype="int32"), "sim": pd.Series([], dtype="float64")})
        ia, xa, na = left["id"].to_numpy(), np.vstack(left["features"].to_numpy()), left["norm"].to_numpy()
        if lo == hi:
            return _best(ia, xa, na, ia, xa, na, threshold, k, True)
        ib, xb, nb = right["id"].to_numpy(), np.vstack(right["features"].to_numpy()), right["norm"].to_numpy()
        return pd.concat([_best(ia, xa, na, ib, xb, nb, threshold, k, False), _best(ib, xb, nb, ia, xa, na, threshold, k, False)])

    return run


def banding(items: int) -> tuple[int, int]:
    """Bands and bits for a catalogue: about eight items to a bucket of evenly spread vectors.

    Longer keys miss more neighbours, so the number of bands grows with the
    square root of the bucket count.  The pairs compared then grow with the
    power 1.5 of the catalogue, not with its square.
    """
    bits = max(4, round(math.log2(max(items, 1) / 8)))
    return round(2 ** (bits / 2 + 1)), bits


def approximate_neighbors(
    vectors: DataFrame,
    k: int = K_NEIGHBORS,
    threshold: float = OFFLINE_THRESHOLD,
    bands: int | None = None,
    bits: int | None = None,
    seed: int = 17,
    block: int = BLOCK,
) -> DataFrame:
    """``(item_id, rank, neighbor_id, sim)``: up to ``k`` approximate neighbours per item.

    ``vectors`` comes from :func:`reelrank.operators.similarity.usable_vectors`.
    The hyperplanes are a ``dims x bands*bits`` matrix fixed by ``seed``.  By
    default both numbers grow with the catalogue (see :func:`banding`).

    A bucket with more than ``block`` items (many near-identical vectors) is
    split into hash sub-blocks, and every pair of its sub-blocks is one group,
    so no group holds more than ``2 * block`` rows.  The bucket sizes form a
    table of at most ``bands * 2**bits`` rows, which is broadcast.
    """
    dims, items = vectors.select(F.max(F.size("features")), F.count("*")).first()
    dims, default = dims or 1, banding(items)
    bands, bits = bands or default[0], bits or default[1]
    planes = _hyperplanes(dims, bands, bits, seed)
    keys = vectors.select("id", "features", "norm").mapInPandas(
        _signatures(planes, bands, bits), "id int, band int, bucket long, features array<double>, norm double"
    )
    sizes = keys.groupBy("band", "bucket").agg(F.ceil(F.count("*") / F.lit(block)).cast("int").alias("_s"))
    placed = keys.join(F.broadcast(sizes), ["band", "bucket"]).withColumn(
        "sub", F.pmod(F.xxhash64("id"), F.col("_s")).cast("int")
    )
    paired = placed.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_s") - 1))).select(
        "band",
        "bucket",
        F.least("sub", "_other").alias("_lo"),
        F.greatest("sub", "_other").alias("_hi"),
        "sub",
        "id",
        "features",
        "norm",
    )
    candidates = paired.groupBy("band", "bucket", "_lo", "_hi").applyInPandas(
        _block_pair_top_k(threshold, k), "item_a int, item_b int, sim double"
    )
    edges = candidates.dropDuplicates(["item_a", "item_b"])
    return rank_neighbors(edges, k)
