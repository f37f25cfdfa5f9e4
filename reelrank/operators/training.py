"""Matrix-factorization training by alternating least squares.

The original settings are rank 50, regularization 0.01 and 5 iterations for
explicit feedback; implicit feedback uses 10 iterations and a confidence
weight alpha.  Spark's own defaults (rank 10, 10 iterations, 0.1) differ, so
every parameter is set explicitly.  A seed makes runs repeatable.  Models
start from the vectors that Spark ML's trainer draws for the same seed, and
come out as that trainer's, but their equations are solved as matrix products.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.operators.evaluation import dot
from reelrank.operators.factorization import factorize

RANK = 50
REG = 0.01
ITERATIONS = 5
IMPLICIT_ITERATIONS = 10
SEED = 42

# The original tuning grid: rank x regularization x alpha, implicit feedback.
IMPLICIT_GRID = [(rank, reg, alpha) for rank in (10, 50) for reg in (1.0, 0.0001) for alpha in (1.0, 40.0)]
# An explicit-feedback grid over rank x regularization.
EXPLICIT_GRID = [(rank, reg) for rank in (10, 50) for reg in (1.0, 0.0001)]


@dataclass(frozen=True)
class AlsParams:
    rank: int = RANK
    reg: float = REG
    iterations: int = ITERATIONS
    implicit: bool = False
    alpha: float = 1.0
    seed: int = SEED


class FactorModel(NamedTuple):
    """``(id, features)`` of the users and of the items."""

    users: DataFrame
    items: DataFrame


def first_vectors(ratings: DataFrame, p: AlsParams) -> DataFrame:
    """``(id, features)``: the random vectors of all users, which depend on their ids and the seed alone."""
    once = ratings.groupBy("user_id").agg(F.first("item_id").alias("item_id"), F.first("rating").alias("rating"))
    return ALS(rank=p.rank, maxIter=0, seed=p.seed, userCol="user_id", itemCol="item_id", ratingCol="rating").fit(once).userFactors


def fit(ratings: DataFrame, p: AlsParams = AlsParams()) -> FactorModel:
    """Fit on ``(user_id, item_id, rating)``; each row is one observation, repeats included."""
    rows = ratings.select("user_id", "item_id", "rating")
    return FactorModel(*factorize(rows, first_vectors(rows, p), p.rank, p.iterations, p.reg, p.alpha if p.implicit else None))


def factor_tables(model: FactorModel) -> DataFrame:
    """``(side, id, features array<double>)`` for the users and the items of a model."""
    side = lambda name, rows: rows.select(F.lit(name).alias("side"), F.col("id").cast("int").alias("id"), F.col("features").cast("array<double>").alias("features"))
    return side("user", model.users).unionByName(side("item", model.items))


def item_vectors(model: FactorModel) -> DataFrame:
    """``(item_id, features array<double>)`` of a model."""
    return model.items.select(F.col("id").cast("int").alias("item_id"), F.col("features").cast("array<double>").alias("features"))


def scored_probe(model: FactorModel, probe: DataFrame) -> DataFrame:
    """Probe lines whose user and item the model knows, with ``prediction`` (double)."""
    vectors = [rows.select(F.col("id").alias(c), F.col("features").cast("array<double>").alias(name)) for rows, c, name in zip(model, ("user_id", "item_id"), ("_u", "_m"))]
    known = probe.join(vectors[0], "user_id").join(vectors[1], "item_id")
    return known.select(*probe.columns, dot(F.col("_u"), F.col("_m")).alias("prediction"))


def probe_rmse(model: FactorModel, probe: DataFrame) -> DataFrame:
    """One row ``(rmse, n_scored)`` over the probe lines the model can score."""
    err = F.col("rating") - F.col("prediction")
    return scored_probe(model, probe).agg(F.sqrt(F.avg(err * err)).alias("rmse"), F.count("*").alias("n_scored"))
