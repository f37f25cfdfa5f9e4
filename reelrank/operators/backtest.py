"""Would a user's current list have held the movie that the user rated next?

Every live rating is judged by the list that the scorer gives for the same
user's rating before it, under several settings at once.  Only lists that can
hold the rated movie are scored: those whose candidates include it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.operators import as_of, scoring
from reelrank.operators.ordinals import running_counts

THRESHOLDS = (0.6, 0.7, 0.8, 0.9)
RECENT_COUNTS = (5, 20)
SETTING = ("threshold", "k_recent")


def judged_ratings(events: DataFrame, history: DataFrame) -> DataFrame:
    """``(event_id, next_item, next_rating)``: ratings of movies new to their user, with the user's event before each.

    First events of a user have no list to be judged by, and repeated ratings
    are left out.
    """
    new = as_of.as_of_exclude(events.select("event_id", "user_id", F.col("item_id").alias("candidate_id")), events, history, events)
    numbered = running_counts(events, "user_id", ["ts", "event_id"], {"place": F.lit(True)})
    later = numbered.join(new.select("event_id"), "event_id", "left_semi")
    later = later.select("user_id", (F.col("place") - 1).alias("place"), F.col("item_id").alias("next_item"), F.col("rating").alias("next_rating"))
    return numbered.select("event_id", "user_id", "place").join(later, ["user_id", "place"]).select("event_id", "next_item", "next_rating")


def hit_positions(
    judged: DataFrame, events: DataFrame, history: DataFrame, neighbors: DataFrame, lookup: DataFrame, thresholds: Sequence[float], recent_counts: Sequence[int]
) -> DataFrame:
    """``(threshold, k_recent, event_id, position, next_rating)`` of every judged movie found in its list.

    The newest ratings of a small ``k_recent`` are the first ones of a larger
    one, and what passes a high threshold passes a lower one.  So the evidence
    is joined once, for the widest setting, and each row counts for all
    settings that it passes.
    """
    hopes = scoring.candidate_items(events, neighbors).join(judged, "event_id").where(F.col("candidate_id") == F.col("next_item"))
    scored = events.join(hopes.select("event_id"), "event_id", "left_semi").checkpoint()
    recent = as_of.as_of_lists(scored, history, events, max(recent_counts))
    evidence = as_of.as_of_exclude(scoring.candidate_evidence(scored, recent, neighbors, lookup, min(thresholds)), scored, history, events)
    settings = F.array(*(F.struct(F.lit(float(t)).alias("threshold"), F.lit(k).alias("k_recent")) for t in thresholds for k in recent_counts))
    passed = F.filter(settings, lambda s: (F.col("sim") > s["threshold"]) & (F.col("slot") < s["k_recent"]))
    scores = scoring.score_candidates(evidence.select("*", F.inline(passed)), SETTING)
    order = Window.partitionBy("event_id", *SETTING).orderBy(F.desc("score"), "candidate_id")  # as long as one neighbour list
    places = scores.withColumn("position", F.row_number().over(order)).join(judged, "event_id")
    return places.where(F.col("candidate_id") == F.col("next_item")).select(*SETTING, "event_id", "position", "next_rating")


def backtest(
    events: DataFrame,
    history: DataFrame,
    neighbors: DataFrame,
    lookup: DataFrame,
    thresholds: Sequence[float] = THRESHOLDS,
    recent_counts: Sequence[int] = RECENT_COUNTS,
) -> DataFrame:
    """``(threshold, k_recent, judged, hits, liked, mrr)``, one row per setting; ``mrr`` is null if no rating is judged."""
    events = events.select("event_id", "user_id", "item_id", "rating", "ts")
    judged = judged_ratings(events, history).checkpoint()
    found = hit_positions(judged, events, history, neighbors, lookup, thresholds, recent_counts)
    hits = found.groupBy(*SETTING).agg(
        F.count("*").alias("hits"), F.count_if(F.col("next_rating") >= scoring.LIKED_AT).alias("liked"), F.sum(1 / F.col("position")).alias("gain")
    )
    settings = events.sparkSession.createDataFrame([(float(t), k) for t in thresholds for k in recent_counts], "threshold double, k_recent int")
    rows = settings.withColumn("judged", F.lit(judged.count())).join(hits, list(SETTING), "left").fillna(0, ["hits", "liked", "gain"])
    mrr = F.when(F.col("judged") > 0, F.col("gain") / F.col("judged"))
    return rows.select(*SETTING, F.col("judged").cast("long").alias("judged"), "hits", "liked", mrr.alias("mrr"))
