"""Small hand-worked cases for the formulas, boundaries and decisions.

All ids, vectors and ratings below are made up for the tests.
"""

import datetime as dt
import math

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from helpers import brute_force_similarity
from pyspark.sql import functions as F

from reelrank.operators import scoring, similarity
from reelrank.sources.history import read_history
from reelrank.sources.messages import decode_rating_events, rating_message_rejects
from reelrank.sources.ratings import MalformedInputError, parse_rating_lines, rating_line_rejects, valid_ratings
from reelrank.sources.recommendation_log import parse_prior_recommendations
from reelrank.sources.serving_files import lookup_edges, parse_neighbor_lists, parse_similarity_lists, serving_file_rejects

FACTORS = [(1, [1.0, 0.0]), (2, [3.0, 4.0]), (3, [4.0, 3.0]), (4, [0.0, 1.0]), (5, [-1.0, 0.0]), (6, [0.0, 0.0])]


def _vectors(spark):
    raw = spark.createDataFrame(FACTORS, "movie_id bigint, features array<double>")
    return similarity.usable_vectors(raw, "movie_id")


@pytest.mark.parametrize("blocks", [1, 2, 5])
def test_similarity_keeps_exact_threshold_and_drops_zero_vector(spark, blocks):
    edges = similarity.item_similarity(_vectors(spark), blocks=blocks)
    got = sorted((r.item_a, r.item_b, round(r.sim, 12)) for r in edges.collect())
    half = [(1, 2, 0.6), (1, 3, 0.8), (2, 3, 0.96), (2, 4, 0.8), (3, 4, 0.6)]
    want = sorted(half + [(b, a, s) for a, b, s in half])
    assert got == want


def _edge_key(r):
    return (r.item_a, r.item_b, round(r.sim, 12))


def test_plain_similarity_matches_blocked(spark):
    plain = brute_force_similarity(_vectors(spark))
    blocked = similarity.item_similarity(_vectors(spark), blocks=3)
    assert sorted(map(_edge_key, plain.collect())) == sorted(map(_edge_key, blocked.collect()))


def test_top_one_neighbour(spark):
    top = similarity.rank_neighbors(similarity.item_similarity(_vectors(spark)), 1)
    assert sorted((r.item_id, r.neighbor_id) for r in top.collect()) == [(1, 3), (2, 3), (3, 2), (4, 2)]


def _scoring_inputs(spark):
    nb = spark.createDataFrame([(1, "10:20,30,40,50")], "line_no bigint, line string")
    sims = spark.createDataFrame(
        [(1, "10:20,0.9 30,0.8 40,0.7 50,0.75"), (2, "11:20,0.8"), (3, "12:20,0.75"), (4, "13:30,0.8"), (5, "30:50,0.9"), (6, "40:11,0.99")],
        "line_no bigint, line string",
    )
    records = spark.createDataFrame(
        [("r1", 1, 11, 4.0, 100), ("r2", 1, 12, 3.0, 200), ("r3", 1, 13, 1.0, 300), ("r4", 1, 50, 2.0, 400), ("r5", 10, 30, 5.0, 100)],
        "record_id string, user_id bigint, movie_id bigint, rate double, ts_millis bigint",
    )
    msgs = spark.createDataFrame(
        [(1, "1|10|5.0|1000"), (2, "2|99|4.0|1001"), (3, "3|10|2.0|1002")], "msg_id bigint, value string"
    ).select("msg_id", F.lit("ratings").alias("topic"), F.lit(0).alias("kafka_partition"), F.col("msg_id").alias("kafka_offset"), "value", F.timestamp_millis(F.lit(1000)).alias("kafka_ts"))
    return decode_rating_events(msgs), read_history(records), parse_neighbor_lists(nb), lookup_edges(parse_similarity_lists(sims))


def _lists(recs):
    return {r.event_id: [(i.item_id, round(i.score, 6)) for i in r["items"]] for r in recs.collect()}


def test_online_scoring_worked_example(spark):
    events, history, nb, lookup = _scoring_inputs(spark)
    got = _lists(scoring.recommend(events, history, nb, lookup))
    assert got == {1: [(20, 4.901629), (30, 1.2)], 2: [], 3: [(20, 1.8), (30, 1.6), (50, 1.5)]}
    assert math.isclose((4.5 + 3.2 + 2.25) / 3 + math.log2(3), 4.901629, abs_tol=1e-6)


def test_few_pairs_are_looked_up(spark):
    # made-up catalogue: movie i has the next 20 as neighbours, and is similar to the next 5
    movies = spark.range(2_000).select(F.col("id").cast("int").alias("item_id"))
    neighbors = movies.select("item_id", F.posexplode(F.expr("sequence(item_id + 1, item_id + 20)")).alias("rank", "neighbor_id"))
    lookup = movies.select(F.col("item_id").alias("lo"), F.explode(F.expr("sequence(item_id + 1, item_id + 5)")).alias("hi"), F.lit(0.9).alias("sim"))
    events = movies.where("item_id < 1900").selectExpr("item_id AS event_id", "1 AS user_id", "item_id", "4D AS rating", "timestamp_seconds(item_id) AS ts")
    recent = events.select("event_id", F.posexplode(F.expr("transform(sequence(0, 19), i -> int(pmod(item_id + i * 97, 2000)))")).alias("slot", "item_id"), "rating")
    pairs = scoring.likely_pairs(events, recent, neighbors, lookup)
    every = scoring.pair_similarity(scoring.candidate_items(events, neighbors), recent, lookup)
    key = ["event_id", "candidate_id", "slot"]
    assert every.where("sim > 0").join(pairs, key, "left_anti").count() == 0
    assert pairs.count() < every.where("sim > 0").count() + every.count() / 50


def test_many_events_get_more_tasks(spark, monkeypatch):
    events, history, nb, lookup = _scoring_inputs(spark)
    few = scoring.score_events(events, history, nb, lookup)
    assert scoring.tasks_for(events) is None
    many = events.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(9)))).withColumn("event_id", F.col("event_id") + 10 * F.col("copy"))
    monkeypatch.setattr(scoring, "EVENTS_A_TASK", 1)
    scored = scoring.score_events(many, history, nb, lookup)
    assert scored.evidence.rdd.getNumPartitions() == many.count() == 30
    assert _lists(scored.recommendations().where("event_id < 10")) == _lists(few.recommendations())


def test_original_exclusion_defect(spark):
    events, history, nb, lookup = _scoring_inputs(spark)
    got = _lists(scoring.score_events(events, history, nb, lookup, exclude_key="item_id").recommendations())
    assert got == {1: [(20, 4.901629), (50, 3.75)], 2: [], 3: [(20, 1.8), (50, 1.5)]}


def test_rating_line_edge_cases(spark):
    # made-up lines covering padding, extra fields and malformed input
    lines = spark.createDataFrame(
        [(1, "train", " \t10,1,5\r\n"), (2, "train", "10,1,5,2005-09-06"), (3, "train", "10,1"), (4, "train", "x,1,5"), (5, "train", ""), (6, "train", "10,u,5"), (7, "train", "10,1,4.5.0")],
        "line_id bigint, file string, line string",
    )
    ok = {r.line_id: (r.user_id, r.item_id, r.rating, str(r.rated_on)) for r in valid_ratings(lines).collect()}
    assert ok == {1: (1, 10, 5.0, "None"), 2: (1, 10, 5.0, "2005-09-06")}
    bad = {r.line_id: r.reason for r in rating_line_rejects(lines).collect()}
    assert bad == {3: "fields", 4: "item", 5: "fields", 6: "user", 7: "rating"}
    with pytest.raises(MalformedInputError):
        parse_rating_lines(lines)


def test_message_edge_cases(spark):
    # made-up message values: valid, extra field, too few fields, padding, NaN, seconds
    values = ["1|10|5.0|1000|x", "1|10|5.0", " 1|10|5.0|1000", "1|10|NaN|1000", "1|10|4|1000.5", None, "u1|10|4|1000", "1|99999999999|4|1"]
    msgs = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "msg_id bigint, value string").select(
        "msg_id", F.lit("ratings").alias("topic"), F.lit(0).alias("kafka_partition"), F.col("msg_id").alias("kafka_offset"), "value", F.current_timestamp().alias("kafka_ts")
    )
    assert [r.event_id for r in decode_rating_events(msgs).collect()] == [0]
    reasons = {r.msg_id: r.reason for r in rating_message_rejects(msgs).collect()}
    assert reasons == {1: "fields", 2: "user", 3: "rating", 4: "time", 5: "null", 6: "user", 7: "item"}


def test_index_file_edge_cases(spark):
    nb = spark.createDataFrame(
        [(1, " 7:1,2,2,3\t"), (2, "8:"), (3, ""), (4, "9:5"), (5, "9:6,7"), (6, "x:1")], "line_no bigint, line string"
    )
    got = sorted((r.item_id, r.rank, r.neighbor_id) for r in parse_neighbor_lists(nb).collect())
    assert got == [(7, 1, 1), (7, 2, 2), (7, 3, 3), (9, 1, 6), (9, 2, 7)]
    sims = spark.createDataFrame([(1, "4:5,0.9 6,0.7 5,0.8"), (2, "5:4,0.5")], "line_no bigint, line string")
    got = sorted((r.item_a, r.item_b, r.sim) for r in parse_similarity_lists(sims).collect())
    assert got == [(4, 5, 0.8), (4, 6, 0.7), (5, 4, 0.5)]
    rejects = sorted((r.file, r.line_no, r.item_id, r.reason) for r in serving_file_rejects(nb, sims).collect())
    assert rejects == [("neighbor", 2, 8, "malformed"), ("neighbor", 4, 9, "superseded"), ("neighbor", 6, None, "malformed")]
