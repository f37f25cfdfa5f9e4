"""How well ranked lists hold what users turn out to like."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def ranking_quality(lists: DataFrame, relevant: DataFrame, k: int) -> DataFrame:
    """One row ``(users, precision, recall, ndcg)`` of means over the users of ``relevant``.

    ``lists`` holds ``(user_id, rank, item_id)`` and ``relevant`` the distinct
    ``(user_id, item_id)`` pairs to find.  Precision counts ``k`` places for
    shorter lists too.  Users without a hit count as 0; without users the
    means are null.
    """
    gain = 1 / F.log2(F.col("rank") + 1)
    hits = lists.join(relevant, ["user_id", "item_id"]).groupBy("user_id").agg(F.count("*").alias("hits"), F.sum(gain).alias("gain"))
    sizes = relevant.groupBy("user_id").agg(F.count("*").alias("n"))
    best = F.aggregate(F.sequence(F.lit(1), F.least(F.col("n"), F.lit(k)).cast("int")), F.lit(0.0), lambda s, i: s + 1 / F.log2(i + 1))
    users = sizes.join(hits, "user_id", "left").fillna(0, ["hits", "gain"])
    mean = lambda x, name: F.avg(x).alias(name)
    return users.agg(F.count("*").alias("users"), mean(F.col("hits") / k, "precision"), mean(F.col("hits") / F.col("n"), "recall"), mean(F.col("gain") / best, "ndcg"))
