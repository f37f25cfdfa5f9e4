"""Online item-based scoring as set-oriented Spark jobs over a table of events.

For each rating event ``(user u, movie m, rating)``:

1. *recent ratings*: the event's own rating plus u's ``k_recent - 1`` newest
   history rows;
2. *candidates*: m's neighbour list, minus every movie u has rated;
3. *evidence*: each (candidate c, recent row r) whose stored similarity
   ``sim(c, r.item)`` passes the online threshold, weighted ``sim * rating``;
4. *score* per candidate::

       mean(sim * rating over E) + log2(max(1, liked)) - log2(max(1, disliked))

   where ``liked`` counts evidence rows with rating >= 3.0.  The divisor is the
   evidence row count, not the sum of similarities.

Instead of a database round trip per event, every step is a join or an
aggregate over the whole batch.  All joins are equi-joins: event id, (user,
item), or the ordered pair (smaller id, larger id); Spark broadcasts the
small serving tables when their measured size allows, and AQE splits skewed
partitions otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.sources.recommendation_log import ITEMS_TYPE

ONLINE_THRESHOLD = 0.7
K_RECENT = 20
LIKED_AT = 3.0
MARKS = ("_mark0", "_mark1", "_mark2")
EVENTS_A_TASK = 50_000


def tasks_for(events: DataFrame) -> int | None:
    """Number of tasks for the pairs and evidence of ``events``; none if the session's own number is enough.

    An event has dozens of these rows, so with a fixed number of tasks the
    memory of each would grow with the number of events.
    """
    tasks = -(-events.count() // EVENTS_A_TASK)
    return tasks if tasks > int(events.sparkSession.conf.get("spark.sql.shuffle.partitions")) else None


def spread(rows: DataFrame, tasks: int | None, *keys: str) -> DataFrame:
    """Deal rows over ``tasks`` by the keys of the join that follows, or leave that to the join."""
    return rows.repartition(tasks, *keys) if tasks else rows


# ---------------------------------------------------------------------------
# recent ratings
# ---------------------------------------------------------------------------


def newest_history(history: DataFrame, n: int) -> DataFrame:
    """Each user's ``n`` newest history rows, numbered 1..n from newest.

    Ties in time go to the larger record id.  The ``row_number() <= n`` filter
    becomes a ``WindowGroupLimit`` that keeps at most ``n`` rows per user on
    the map side, so even a user holding a large share of all rows sends only
    ``n`` rows per input partition through the shuffle.
    """
    w = Window.partitionBy("user_id").orderBy(F.col("ts").desc(), F.col("record_id").desc())
    return history.withColumn("slot", F.row_number().over(w)).where(F.col("slot") <= n)


def recent_ratings(events: DataFrame, history: DataFrame, k_recent: int = K_RECENT) -> DataFrame:
    """``(event_id, slot, record_id, item_id, rating)``: slot 0 is the event itself."""
    own = events.select(
        "event_id",
        F.lit(0).alias("slot"),
        F.lit(None).cast("string").alias("record_id"),
        "item_id",
        "rating",
    )
    users = events.select("user_id").distinct()
    active = history.join(users, "user_id", "left_semi")
    top = newest_history(active, k_recent - 1)
    stored = events.select("event_id", "user_id").join(top, "user_id").select(
        "event_id", "slot", "record_id", "item_id", "rating"
    )
    return own.unionByName(stored)


def recent_lists(events: DataFrame, history: DataFrame, k_recent: int = K_RECENT) -> DataFrame:
    """The rows of :func:`recent_ratings` as one list per event: ``(event_id, recent)``, in the order of the slots.

    A user's stored ratings are put together once and go to all events of the
    user as one row.
    """
    users = events.select("user_id").distinct()
    top = newest_history(history.join(users, "user_id", "left_semi"), k_recent - 1)
    stored = top.groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("slot", "item_id", "rating"))).alias("stored"))
    joined = events.select("event_id", "user_id", "item_id", "rating").join(stored, "user_id", "left")
    return joined.select("event_id", with_own("stored").alias("recent"))


def with_own(older: str) -> Column:
    """An event's own rating, then those in the column ``older``, which may be null."""
    own = F.array(F.struct(F.col("item_id").alias("recent_item"), "rating"))
    return F.coalesce(F.concat(own, _entries(older)), own)


def _entries(ratings: str) -> Column:
    return F.transform(ratings, lambda r: F.struct(r["item_id"].alias("recent_item"), r["rating"].alias("rating")))


def _listed(recent: DataFrame) -> DataFrame:
    """Recent ratings as one list per event, if they aren't yet."""
    if "recent" in recent.columns:
        return recent
    slots = recent.groupBy("event_id").agg(F.sort_array(F.collect_list(F.struct("slot", "item_id", "rating"))).alias("slots"))
    return slots.select("event_id", _entries("slots").alias("recent"))


def recent_rows(lists: DataFrame) -> DataFrame:
    """``(event_id, slot, item_id, rating)`` from one list per event."""
    rows = lists.select("event_id", F.posexplode("recent").alias("slot", "r"))
    return rows.select("event_id", "slot", F.col("r.recent_item").alias("item_id"), "r.rating")


# ---------------------------------------------------------------------------
# candidates
# ---------------------------------------------------------------------------


def candidate_items(events: DataFrame, neighbors: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """``(event_id, user_id, item_id, rank, candidate_id)``: the rated movie's whole list, with the columns ``keep`` of either table."""
    columns = ["event_id", "user_id", "item_id", "rank", "candidate_id", *keep]
    nb = neighbors.withColumnRenamed("neighbor_id", "candidate_id")
    own = [c for c in events.columns if c in columns]
    return events.select(*own).join(nb, "item_id").select(*columns)


def rated_pairs(history: DataFrame) -> DataFrame:
    """Distinct (user_id, item_id) pairs of the history (partially aggregated map-side)."""
    return history.select("user_id", "item_id").distinct()


def exclude_rated(candidates: DataFrame, history: DataFrame, exclude_key: str = "user_id") -> DataFrame:
    """Candidates whose movie the user has not rated anywhere in ``history``.

    ``exclude_key='item_id'`` reproduces a known defect of the original
    scorer: it looked up the history of the user whose id equals the rated
    movie's id.  The join key is (user, movie), so one heavy user does not
    land in one task.
    """
    rated = rated_pairs(history).select(
        F.col("user_id").alias("_who"), F.col("item_id").alias("candidate_id")
    )
    return candidates.withColumn("_who", F.col(exclude_key)).join(
        rated, ["_who", "candidate_id"], "left_anti"
    ).drop("_who")


# ---------------------------------------------------------------------------
# evidence and scores
# ---------------------------------------------------------------------------


def pair_similarity(candidates: DataFrame, recent: DataFrame, lookup: DataFrame) -> DataFrame:
    """Every (event, candidate, recent slot) with ``sim``, 0 when the index lacks the pair.

    ``lookup`` holds ``(lo, hi, sim)`` with ``lo < hi``; a self pair never
    matches and so scores 0.
    """
    rated = recent.select("event_id", "slot", F.col("item_id").alias("recent_item"), "rating")
    pairs = _ordered(candidates.join(rated, "event_id"))
    return pairs.join(lookup, ["lo", "hi"], "left").select(
        *candidates.columns, "slot", "recent_item", "rating", F.coalesce("sim", F.lit(0.0)).alias("sim")
    )


def _ordered(pairs: DataFrame) -> DataFrame:
    """Add the key of each pair in the similarity lookup."""
    return pairs.withColumn("lo", F.least("candidate_id", "recent_item")).withColumn("hi", F.greatest("candidate_id", "recent_item"))


def _mark_bits(item: str) -> list[Column]:
    """The bit that a movie sets in each of the marks."""
    return [F.pmod(F.xxhash64(F.col(item).cast("long"), F.lit(i)), F.lit(64)).cast("int") for i in range(len(MARKS))]


def partner_marks(lookup: DataFrame) -> DataFrame:
    """``(neighbor_id, *MARKS)``: for each movie of the lookup, a few bits that all its partners set.

    A movie whose bits are not all set is no partner.  One whose bits are set
    may still be none, so the lookup has the last word.
    """
    sides = lookup.select(F.col("lo").alias("neighbor_id"), F.col("hi").alias("partner")).union(lookup.select("hi", "lo"))
    bit = lambda at: F.call_function("shiftleft", F.lit(1).cast("long"), at)
    return sides.groupBy("neighbor_id").agg(*(F.bit_or(bit(at)).alias(m) for m, at in zip(MARKS, _mark_bits("partner"))))


def likely_pairs(events: DataFrame, recent: DataFrame, neighbors: DataFrame, lookup: DataFrame) -> DataFrame:
    """Pairs of a neighbour of the rated movie and a recent movie: all that ``lookup`` holds, and few others.

    An event has hundreds of such pairs, and the lookup holds few of them.  So
    each event takes its recent ratings along to the neighbour list, where the
    marks rule out nearly all other pairs before any is sent on.  ``recent``
    holds rows with slots from 0 without gaps, or such lists.
    """
    rated = events.select("event_id", "user_id", "item_id", "ts").join(_listed(recent), "event_id")
    near = candidate_items(rated, neighbors.join(partner_marks(lookup), "neighbor_id"), ["ts", "recent", *MARKS])
    pairs = near.select("event_id", "user_id", "item_id", "ts", "candidate_id", *MARKS, F.posexplode("recent").alias("slot", "r")).select("*", "r.*").drop("r")
    for mark, at in zip(MARKS, _mark_bits("recent_item")):
        pairs = pairs.where(F.getbit(mark, at) == 1)
    return pairs.drop(*MARKS)


def candidate_evidence(
    events: DataFrame,
    recent: DataFrame,
    neighbors: DataFrame,
    lookup: DataFrame,
    threshold: float = ONLINE_THRESHOLD,
    inclusive: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """``(event_id, user_id, item_id, ts, candidate_id, slot, sim, rating, weighted)`` with sim past the threshold.

    Candidates are the rated movie's neighbours, whether the user has rated
    them or not.
    """
    passed = F.col("sim") >= threshold if inclusive else F.col("sim") > threshold
    if threshold > 0 or (threshold == 0 and not inclusive):
        # A missing pair counts 0 and cannot pass, so inner joins suffice.
        known = lookup.where(passed)
        # there are far more pairs than similarities, so these are listed under both orders rather than each pair given a key
        both = known.select(F.col("lo").alias("candidate_id"), F.col("hi").alias("recent_item"), "sim").union(known.select("hi", "lo", "sim"))
        pairs = spread(likely_pairs(events, recent, neighbors, known), tasks, "candidate_id", "recent_item")
        sims = pairs.join(both, ["candidate_id", "recent_item"])
    else:
        rows = recent_rows(recent) if "recent" in recent.columns else recent
        sims = pair_similarity(candidate_items(events, neighbors, ["ts"]), rows, lookup).where(passed)
    weighted = (F.col("sim") * F.col("rating")).alias("weighted")
    return sims.select("event_id", "user_id", "item_id", "ts", "candidate_id", "slot", "sim", "rating", weighted)


def evidence_counts(evidence: DataFrame) -> DataFrame:
    """``(event_id, candidate_id, n, liked, disliked)`` per candidate with evidence."""
    # an event has one user; with the user in the key, rows that lie by user and candidate stay where they are
    counts = evidence.groupBy("event_id", "user_id", "candidate_id").agg(
        F.count("*").alias("n"),
        F.count_if(F.col("rating") >= LIKED_AT).alias("liked"),
        F.count_if(F.col("rating") < LIKED_AT).alias("disliked"),
    )
    return counts.drop("user_id")


def priority(weighted_sum: Column, n: Column, liked: Column, disliked: Column) -> Column:
    """The recommendation priority of one candidate."""
    return (
        weighted_sum / n
        + F.log2(F.greatest(F.lit(1), liked).cast("double"))
        - F.log2(F.greatest(F.lit(1), disliked).cast("double"))
    )


def score_candidates(evidence: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``(event_id, user_id, candidate_id, *by, score)`` for every candidate with evidence, apart for each value of the columns ``by``."""
    agg = evidence.groupBy("event_id", "user_id", "candidate_id", *by).agg(
        F.sum("weighted").alias("_w"),
        F.count("*").alias("_n"),
        F.count_if(F.col("rating") >= LIKED_AT).alias("_l"),
        F.count_if(F.col("rating") < LIKED_AT).alias("_d"),
    )
    return agg.select(
        "event_id", "user_id", "candidate_id", *by, priority(F.col("_w"), F.col("_n"), F.col("_l"), F.col("_d")).alias("score")
    )


def ranked_items(scores: DataFrame, key: str = "event_id", item: str = "candidate_id") -> DataFrame:
    """``(key, items)``: scored movies per key, by score descending then id ascending.

    A list holds at most one entry per neighbour of one movie, so it is
    bounded by the neighbour-list length.
    """
    # moved as plain rows, which take less space than the short lists that each task could make of them
    packed = scores.select(key, item, "score").repartition(key).groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct("score", (-F.col(item).cast("long")).alias("k"))), asc=False).alias("_s")
    )
    entry = lambda s: F.struct((-s["k"]).cast(scores.schema[item].dataType).alias("item_id"), s["score"].alias("score"))
    return packed.select(key, F.transform("_s", entry).alias("items"))


def attach_items(events: DataFrame, items: DataFrame) -> DataFrame:
    """Left join lists onto events; an event with nothing scored gets ``[]``."""
    return events.join(items, "event_id", "left").withColumn(
        "items", F.coalesce(F.col("items"), F.array().cast(ITEMS_TYPE))
    )


# ---------------------------------------------------------------------------
# the whole per-event plan
# ---------------------------------------------------------------------------


@dataclass
class Scoring:
    """Intermediate tables of one scoring run over a batch of events."""

    events: DataFrame
    recent: DataFrame
    candidates: DataFrame
    kept: DataFrame
    evidence: DataFrame
    scores: DataFrame

    def recommendations(self) -> DataFrame:
        """``(event_id, user_id, item_id, ts, items)``, one row per event."""
        items = ranked_items(self.scores)
        base = self.events.select("event_id", "user_id", "item_id", "ts")
        return attach_items(base, items)


def score_events(
    events: DataFrame,
    history: DataFrame,
    neighbors: DataFrame,
    lookup: DataFrame,
    k_recent: int = K_RECENT,
    threshold: float = ONLINE_THRESHOLD,
    exclude_key: str = "user_id",
) -> Scoring:
    """Build the scoring plan for ``events`` against a history snapshot.

    ``history`` is used whole for exclusion and cut to ``k_recent - 1`` rows
    per user for recent ratings; both are first narrowed to the users (or, in
    the defect-compatible mode, the movie ids) that occur in ``events``.
    """
    ev = events.select("event_id", "user_id", "item_id", "rating", "ts")
    recent = recent_ratings(ev, history, k_recent)
    cands = candidate_items(ev, neighbors)
    who = ev.select(F.col(exclude_key).alias("user_id")).distinct()
    excl_history = history.join(who, "user_id", "left_semi")
    kept = exclude_rated(cands, excl_history, exclude_key)
    tasks = tasks_for(ev)
    evidence = candidate_evidence(ev, recent_lists(ev, history, k_recent), neighbors, lookup, threshold, tasks=tasks)
    evidence = exclude_rated(spread(evidence, tasks, exclude_key, "candidate_id"), excl_history, exclude_key)
    scores = score_candidates(evidence, ["ts"])
    return Scoring(ev, recent, cands, kept, evidence, scores)


def recommend(
    events: DataFrame,
    history: DataFrame,
    neighbors: DataFrame,
    lookup: DataFrame,
    k_recent: int = K_RECENT,
    threshold: float = ONLINE_THRESHOLD,
) -> DataFrame:
    """Scored unseen similar movies for every event: ``(event_id, user_id, item_id, ts, items)``."""
    return score_events(events, history, neighbors, lookup, k_recent, threshold).recommendations()


def candidate_funnel(s: Scoring) -> DataFrame:
    """Per event: neighbours listed, excluded as rated, kept, scored, recent ratings."""
    listed = s.candidates.groupBy("event_id").agg(F.count_distinct("candidate_id").alias("listed"))
    kept = s.kept.groupBy("event_id").agg(F.count_distinct("candidate_id").alias("kept"))
    scored = s.scores.groupBy("event_id").agg(F.count("*").alias("scored"))
    recent = s.recent.groupBy("event_id").agg(F.count("*").alias("recent"))
    out = (
        s.events.select("event_id")
        .join(listed, "event_id", "left")
        .join(kept, "event_id", "left")
        .join(scored, "event_id", "left")
        .join(recent, "event_id", "left")
    )
    return out.select(
        "event_id",
        _count_or_zero("listed").alias("listed"),
        (_count_or_zero("listed") - _count_or_zero("kept")).alias("excluded"),
        _count_or_zero("kept").alias("kept"),
        _count_or_zero("scored").alias("scored"),
        _count_or_zero("recent").alias("recent"),
    )


def _count_or_zero(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(0)).cast("int")


def pack_recommendations(recs: DataFrame) -> DataFrame:
    """Render each list as ``'item_id,score|item_id,score'`` ('' when empty)."""
    text = F.array_join(
        F.transform("items", lambda e: F.concat(e["item_id"].cast("string"), F.lit(","), e["score"].cast("string"))),
        "|",
    )
    return recs.select("event_id", "user_id", text.alias("recommending"), F.size("items").alias("n_items"))
