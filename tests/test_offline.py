"""Offline similarity, index files, training invariants and model storage."""

import numpy as np
import pytest
from helpers import brute_force_similarity, canonical, data_dir
from pyspark.sql import functions as F

from reelrank.operators import approximate, similarity
from reelrank.sources.serving_files import parse_neighbor_lists, parse_similarity_lists
from reelrank.sources.tables import Tables


def _vectors(spark, scale="sf0.01"):
    return similarity.usable_vectors(Tables(spark, data_dir(scale)).raw("movie_factors"), "movie_id")


@pytest.mark.parametrize("blocks", [1, 4, 9])
def test_edges_do_not_depend_on_block_count(spark, blocks):
    v = _vectors(spark)
    edges = similarity.item_similarity(v, blocks=blocks)
    assert canonical(edges.collect()) == canonical(brute_force_similarity(v).collect())


def test_edges_are_symmetric_without_self_pairs(spark):
    edges = similarity.item_similarity(_vectors(spark))
    assert edges.where("item_a = item_b").count() == 0
    mirrored = edges.select(F.col("item_b").alias("item_a"), F.col("item_a").alias("item_b"), "sim")
    assert edges.exceptAll(mirrored).count() == 0


def test_approximate_neighbours_recall_and_exact_sims(spark):
    v = _vectors(spark, "sf0.1")
    exact = similarity.rank_neighbors(similarity.item_similarity(v), 20)
    approx = approximate.approximate_neighbors(v, 20)
    hits = approx.join(exact.select("item_id", "neighbor_id"), ["item_id", "neighbor_id"]).count()
    assert hits / exact.count() >= 0.9
    assert approx.groupBy("item_id").count().where("count > 20").count() == 0
    check = approx.join(exact.select("item_id", "neighbor_id", F.col("sim").alias("s2")), ["item_id", "neighbor_id"])
    assert check.where(F.abs(F.col("sim") - F.col("s2")) > 1e-9 * F.abs("s2")).count() == 0


def test_approximate_neighbours_unchanged_by_bucket_splitting(spark):
    v = _vectors(spark, "sf0.01")
    whole = approximate.approximate_neighbors(v, 20)
    split = approximate.approximate_neighbors(v, 20, block=5)
    assert canonical(whole.collect()) == canonical(split.collect())


def test_approximate_neighbours_with_one_crowded_bucket(spark):
    # made-up vectors: 400 small perturbations of one direction, plus 100 random ones
    rnd = np.random.default_rng(3)
    base = rnd.standard_normal(8)
    rows = [(i, (base + 0.01 * rnd.standard_normal(8)).tolist()) for i in range(400)]
    rows += [(400 + i, rnd.standard_normal(8).tolist()) for i in range(100)]
    v = similarity.usable_vectors(spark.createDataFrame(rows, "movie_id int, features array<double>"), "movie_id")
    exact = similarity.rank_neighbors(brute_force_similarity(v), 10)
    approx = approximate.approximate_neighbors(v, 10, block=32)
    crowded = exact.where("item_id < 400")
    hits = approx.join(crowded.select("item_id", "neighbor_id"), ["item_id", "neighbor_id"]).count()
    assert hits / crowded.count() >= 0.99
    check = approx.join(exact.select("item_id", "neighbor_id", F.col("sim").alias("s2")), ["item_id", "neighbor_id"])
    assert check.where(F.abs(F.col("sim") - F.col("s2")) > 1e-9 * F.abs("s2")).count() == 0
