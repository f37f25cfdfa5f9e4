"""Nightly jobs against plain versions over all pairs of users and movies."""

import datetime as dt
import math
import random
import tracemalloc
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from helpers import data_dir
from reelrank.operators.ranking_quality import ranking_quality
from reelrank.sources.recommendation_log import parse_prior_recommendations
from reelrank.sources.tables import Tables

SCALE = "sf0.001"


class Plain:
    """The same inputs as Python lists."""

    def __init__(self, spark):
        t = Tables(spark, data_dir(SCALE))
        self.lines = [r.asDict() for r in t.ratings().collect()]
        self.history = [r.asDict() for r in t.history().collect()]
        self.events = [r.asDict() for r in t.events().collect()]
        self.log = [r.asDict() for r in parse_prior_recommendations(t.raw("prior_recommendations")).collect()]
        fine = lambda v: len(v) == 50 and all(math.isfinite(x) for x in v) and any(v)
        self.users = {r.user_id: np.array(r.features) for r in t.raw("user_factors").collect() if fine(r.features)}
        self.movies = {r.movie_id: np.array(r.features) for r in t.raw("movie_factors").collect() if fine(r.features)}
        self.all_movies = {r.movie_id for r in t.raw("movie_factors").collect()}
        self.train = [r for r in self.lines if r["file"] == "train"]
        self.seen = {(r["user_id"], r["item_id"]) for r in [*self.train, *self.history, *self.events]}

    def best(self, user, vector, seen, k=20):
        scores = sorted((-float(np.sum(vector * y)), i) for i, y in self.movies.items() if (user, i) not in seen)
        return [(i, -s) for s, i in scores[:k]]

    def next_files(self):
        never = dt.date.min
        aged = [((0, r["rated_on"] or never, r["line_id"]), r) for r in self.lines]
        aged += [((1, r["ts"], 0, r["record_id"]), r) for r in self.history] + [((1, r["ts"], 1, r["event_id"]), r) for r in self.events]
        newest = {}
        for age, r in sorted(aged, key=lambda x: x[0]):
            newest[r["user_id"], r["item_id"]] = (age, r["rating"])
        by_user = defaultdict(list)
        for (user, item), (age, _) in newest.items():
            by_user[user].append((age, item))
        held = {(user, max(pairs)[1]) for user, pairs in by_user.items() if len(pairs) > 1}
        return {pair: (rating, "probe" if pair in held else "train") for pair, (_, rating) in newest.items()}


@pytest.fixture(scope="module")
def plain(spark):
    return Plain(spark)


def close(got, expected):
    assert [g[:-1] for g in got] == [e[:-1] for e in expected]
    assert np.allclose([g[-1] for g in got], [e[-1] for e in expected])


def ridge(ratings, movies, reg=0.01):
    y, r = np.array([movies[i] for i, _ in ratings]), np.array([x for _, x in ratings])
    return np.linalg.solve(y.T @ y + reg * len(r) * np.eye(y.shape[1]), y.T @ r)


def plain_quality(lists, relevant, k=20):
    rows = []
    for user, wanted in relevant.items():
        hits = [rank for rank, item in enumerate(lists.get(user, []), 1) if item in wanted]
        best = sum(1 / math.log2(i + 1) for i in range(1, min(k, len(wanted)) + 1))
        rows.append((len(hits) / k, len(hits) / len(wanted), sum(1 / math.log2(i + 1) for i in hits) / best))
    return [len(rows), *np.mean(rows, axis=0)]


def test_ranking_quality_without_users(spark):
    lists = spark.createDataFrame([(1, 1, 1)], "user_id long, rank int, item_id long")
    assert tuple(ranking_quality(lists, lists.select("user_id", "item_id").limit(0), 20).first()) == (0, None, None, None)
