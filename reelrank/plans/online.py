"""Online scoring jobs over the raw tables of a folder, one function per report.

Each function takes a session and the folder holding the raw tables and
returns a lazy DataFrame; nothing is collected.  Events are the valid live
messages, history is the whole stored history (a snapshot, not bounded by
event time) unless a function says otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators import as_of, backtest, scoring
from reelrank.sources.tables import Tables


def _scoring(spark: SparkSession, folder: str, exclude_key: str = "user_id") -> scoring.Scoring:
    t = Tables(spark, folder)
    return scoring.score_events(t.events(materialize=True), t.history(), t.neighbors(), t.lookup(), exclude_key=exclude_key)


def recent_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Each live rating with the user's newest stored ratings (slot 0 is the event)."""
    t = Tables(spark, folder)
    return scoring.recent_ratings(t.events(), t.history())


def candidate_items(spark: SparkSession, folder: str) -> DataFrame:
    """Each live rating with the rated movie's whole neighbour list."""
    t = Tables(spark, folder)
    return scoring.candidate_items(t.events(), t.neighbors())


def exclude_rated(spark: SparkSession, folder: str) -> DataFrame:
    """Candidates the rating user has not rated anywhere in the stored history."""
    return _scoring(spark, folder).kept.select("event_id", "user_id", "candidate_id")


def pair_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Online similarity of every (candidate, recent movie) pair, 0 when not indexed."""
    t = Tables(spark, folder)
    s = _scoring(spark, folder)
    return scoring.pair_similarity(s.kept, s.recent, t.lookup()).select(
        "event_id", "candidate_id", "slot", "recent_item", "sim"
    )


def candidate_evidence(spark: SparkSession, folder: str) -> DataFrame:
    """(event, candidate, recent slot) rows whose similarity passes the online threshold."""
    return _scoring(spark, folder).evidence.select("event_id", "candidate_id", "slot", "sim", "rating", "weighted")


def evidence_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Liked and disliked evidence counts per event and candidate."""
    return scoring.evidence_counts(_scoring(spark, folder).evidence)


def score_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Recommendation priority of every scored candidate of every live rating."""
    return _scoring(spark, folder).scores.select("event_id", "user_id", "candidate_id", "score")


def recommend(spark: SparkSession, folder: str) -> DataFrame:
    """For every live rating, the ranked list of unseen similar movies."""
    return _scoring(spark, folder).recommendations()


def candidate_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Per live rating: candidates listed, excluded, kept and scored, and recent ratings used."""
    return scoring.candidate_funnel(_scoring(spark, folder))


def pack_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Each live rating's list rendered as the stored text record."""
    return scoring.pack_recommendations(recommend(spark, folder))


def recommend_reference_exclusion(spark: SparkSession, folder: str) -> DataFrame:
    """Recommendations with the original scorer's exclusion defect reproduced."""
    return _scoring(spark, folder, exclude_key="item_id").recommendations().drop("ts")


def recommend_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Recommendations where each rating sees only the history older than itself."""
    t = Tables(spark, folder)
    return as_of.recommend_as_of(t.events(materialize=True), t.history(), t.neighbors(), t.lookup())


def online_scorer_backtest(
    spark: SparkSession, folder: str, thresholds: Sequence[float] = backtest.THRESHOLDS, recent_counts: Sequence[int] = backtest.RECENT_COUNTS
) -> DataFrame:
    """Per setting of the scorer: how often a user's current list held the movie that the user rated next."""
    t = Tables(spark, folder)
    return backtest.backtest(t.events(materialize=True), t.history(), t.neighbors(), t.lookup(), thresholds, recent_counts)


def history_for_event_users(spark: SparkSession, folder: str) -> DataFrame:
    """Stored ratings of the users who appear in the live events."""
    t = Tables(spark, folder)
    return t.history().join(t.events().select("user_id"), "user_id", "left_semi").select(
        "record_id", "user_id", "item_id", "rating", "ts"
    )


def response_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Seconds from each live rating's event time until its record is produced.

    The scores are materialized first (a checkpoint in the shared folder) and
    the production time is taken after that, so the delay includes scoring.
    """
    import datetime as dt

    from reelrank.streaming.recommender import with_delay

    t = Tables(spark, folder)
    events = t.events(materialize=True)
    recs = scoring.score_events(events, t.history(), t.neighbors(), t.lookup()).recommendations()
    recs = recs.join(events.select("event_id", "received_at"), "event_id").checkpoint(eager=True)
    return with_delay(recs, dt.datetime.now(dt.timezone.utc)).select("event_id", "ts", "delay_s")


def user_recent_snapshot(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """Each user's newest ``n`` stored ratings as one list, with the user's row count."""
    h = Tables(spark, folder).history()
    top = scoring.newest_history(h, n)
    lists = top.groupBy("user_id").agg(
        F.sort_array(F.collect_list(F.struct("slot", "item_id", "rating", "ts"))).alias("_r")
    )
    totals = h.groupBy("user_id").agg(F.count("*").alias("n_total"))
    return lists.join(totals, "user_id").select(
        "user_id",
        F.transform("_r", lambda r: F.struct(r["item_id"].alias("item_id"), r["rating"].alias("rating"), r["ts"].alias("ts"))).alias("recent"),
        "n_total",
    )


def user_coverage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per user with live ratings: ratings, how many got an empty list, and mean list length.

    Users whose ratings mostly produce empty lists are those the item-based
    scorer cannot serve (unknown movies, no neighbours, or everything already
    rated).
    """
    recs = recommend(spark, folder)
    return recs.groupBy(F.col("user_id")).agg(
        F.count("*").alias("ratings"),
        F.count_if(F.size("items") == 0).alias("empty"),
        F.avg(F.size("items")).alias("mean_items"),
    )
