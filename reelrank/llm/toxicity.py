"""Toxicity scores from class-conditional Kneser-Ney models of words and word pairs.

Toxic and ordinary text each get an interpolated bigram model.  A word's
weight is the number of different words it follows, so a copied passage
counts once; expressions that tell little of a class fall back to counts that
both classes share.  A document's score compares the two log-likelihoods per
word.

The models are a table that grows with the labelled text.  A word pair's log
ratio is the sum of one weight for its word, one for the word before and one
for the pair; the table lists the weights that are not 0.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.text import broadcast_small, compact, materialize, word_hashes

DISCOUNT = 0.75
SHARED_COUNTS = 5.0
CHUNK = 1 << 21
PRUNE = 1.0
CURVE_STEPS = 1_000
BROADCAST_WEIGHTS = 1 << 22
ANY_BEFORE = 0xFFFFFFFF
ANY_WORD = -1 << 32


@dataclass
class ClassModels:
    """Weights that are not 0 (key, weight), and the curve from a text's mean weight to a probability.

    A key is a packed pair; all bits set in one half stand for any word there.
    """

    weights: DataFrame
    slope: float = 1.0
    offset: float = 0.0


def packed_pairs(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Every word with the one before it, as (word << 32 | previous); 0 stands before the first word."""
    for first, hashes, bounds in word_hashes(texts, letters_only=True):
        short = hashes >> np.uint64(32)
        before = np.concatenate((np.zeros(1, np.uint64), short[:-1])) if len(short) else short
        before[bounds[:-1][bounds[:-1] < bounds[1:]]] = 0
        yield first, (short << np.uint64(32)) | before, bounds


def pair_counts(labelled: DataFrame) -> DataFrame:
    """Toxic and ordinary texts that hold each word pair: (key, toxic, ordinary)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            toxic = np.array(batch.column(0).to_pylist(), bool)
            for first, keys, bounds in packed_pairs(batch.column(1)):
                each = [np.unique(keys[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]  # a text counts a pair once
                held.append((np.concatenate(each), np.repeat(toxic[first : first + len(each)], [len(x) for x in each])))
                if sum(len(keys) for keys, _ in held) > CHUNK:
                    yield combined(held)
                    held = []
        if held:
            yield combined(held)

    def combined(held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        keys, marks = (np.concatenate(x) for x in zip(*held))
        found, at = np.unique(keys, return_inverse=True)
        total = np.bincount(at, minlength=len(found))
        bad = np.bincount(at[marks], minlength=len(found))
        return pa.record_batch({"key": found.view(np.int64), "toxic": bad, "ordinary": total - bad})

    rows = labelled.select((F.col("toxic") == 1).alias("bad"), "text").mapInArrow(count, "key long, toxic long, ordinary long")
    return rows.groupBy("key").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))


def _lift(own: Column, expected: Column) -> Column:
    """How far a count departs from the expected one; 1 if by less than the factor exp(``PRUNE``)."""
    lift = (F.greatest(own - DISCOUNT, F.lit(0.0)) + SHARED_COUNTS) / (expected + SHARED_COUNTS)
    return F.when(F.abs(F.log(lift)) < PRUNE, 1.0).otherwise(lift)


def fit_class_models(labelled: DataFrame) -> ClassModels:
    """Fit both models to all (text, toxic) rows.

    Counts cover every row, word and pair.  Estimates that differ from the
    shared one by less than the factor exp(``PRUNE``) are pruned, as they tell
    the mix of languages in a class rather than its tone.
    """
    pairs = compact(pair_counts(labelled))
    either = ("toxic", "ordinary")
    different = [F.sum(F.signum(c)).cast("long").alias(c) for c in either]
    totals = pairs.agg(F.count("*").alias("types"), *different).first()
    types = max(totals.types, 1)

    # a word's class probability: its shared one, moved by how far its number of different predecessors departs from the expected one
    words = pairs.groupBy(F.col("key").bitwiseOR(ANY_BEFORE).alias("word")).agg(F.count("*").alias("shared"), *different)
    shared = F.col("shared") / types
    words = materialize(words.select("word", shared.alias("p"), *(_lift(F.col(c), shared * (totals[c] or 0)).alias(f"{c}_lift") for c in either)))

    # a pair's class probability is moved in the same way; with fewer texts than this, no count can depart far enough
    first, size = F.col("key").bitwiseOR(ANY_WORD).alias("first"), F.col("toxic") + F.col("ordinary")
    firsts = pairs.groupBy(first).agg(*(F.sum(c).alias(f"{c}_n") for c in either))
    telling = pairs.where(size >= SHARED_COUNTS * (math.exp(PRUNE) - 1)).select("*", first).join(firsts, "first")
    follows = size / (F.col("toxic_n") + F.col("ordinary_n"))
    telling = telling.select("key", "first", follows.alias("follows"), *(_lift(F.col(c), follows * F.col(f"{c}_n")).alias(f"{c}_own") for c in either))
    telling = materialize(telling.where("toxic_own != ordinary_own"))
    left = [F.greatest(1 - F.sum(F.col("follows") * F.col(f"{c}_own")), F.lit(0.01)).alias(f"{c}_left") for c in either]
    left = materialize(telling.groupBy("first").agg(*left))

    full = telling.withColumn("word", F.col("key").bitwiseOR(ANY_BEFORE)).join(words, "word").join(left, "first")
    p = {c: F.col("follows") * F.col(f"{c}_own") + F.col(f"{c}_left") * F.col("p") * F.col(f"{c}_lift") for c in either}
    ratio = lambda kind: F.log(F.col(f"toxic_{kind}") / F.col(f"ordinary_{kind}"))
    weights = full.select("key", (F.log(p["toxic"] / p["ordinary"]) - ratio("left") - ratio("lift")).alias("weight"))
    weights = weights.unionAll(words.select("word", ratio("lift"))).unionAll(left.select("first", ratio("left")))
    return ClassModels(materialize(weights.where("weight != 0")))


def _shares(texts: DataFrame) -> DataFrame:
    """The share of each text's words that have a key, for all keys in it: (text_hash, key, share)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wide = np.array([0, ANY_BEFORE, ANY_WORD], np.int64).view(np.uint64)[:, None]
        for batch in batches:
            names = batch.column(0).to_numpy()
            for first, keys, bounds in packed_pairs(batch.column(1)):
                each = [np.unique(keys[a:b] | wide, return_counts=True) for a, b in zip(bounds[:-1], bounds[1:])]
                found = np.concatenate([k for k, _ in each])
                share = np.concatenate([n / max(b - a, 1) for (_, n), a, b in zip(each, bounds[:-1], bounds[1:])])
                owner = np.repeat(names[first : first + len(each)], [len(k) for k, _ in each])
                yield pa.record_batch({"text_hash": owner, "key": found.view(np.int64), "share": share})

    return texts.select("text_hash", "text").mapInArrow(count, "text_hash long, key long, share double")


def log_ratio_per_word(docs: DataFrame, models: ClassModels, *keep: str) -> DataFrame:
    """Mean log ratio of each text's words, 0 for a text without words, with the columns ``keep``."""
    texts = docs.select(*keep, "text", F.xxhash64("text").alias("text_hash"))
    found = _shares(texts).join(broadcast_small(models.weights, BROADCAST_WEIGHTS), "key")
    sums = found.groupBy("text_hash").agg(F.sum(F.col("share") * F.col("weight")).alias("total"))
    copies = texts.groupBy("text_hash").agg(F.count("*").alias("n"))  # each copy of a text adds the same
    ratios = sums.join(copies, "text_hash").select("text_hash", (F.col("total") / F.col("n")).alias("ratio"))
    return texts.join(ratios, "text_hash", "left").select(*keep, F.coalesce("ratio", F.lit(0.0)).alias("ratio"))


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, text, toxic) of all labelled documents."""
    marks = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    return docs.select("doc_id", "text").join(broadcast_small(materialize(marks), BROADCAST_WEIGHTS), "doc_id")


def fit_toxicity(labelled: DataFrame) -> ClassModels:
    """Class models and the logistic curve that turns their ratio into a probability.

    ``labelled`` holds (doc_id, text, toxic).  The curve is fitted to a fifth
    of the rows, which the counts leave out.
    """
    part = F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(5))
    models = fit_class_models(labelled.where(part != 0))
    held = log_ratio_per_word(labelled.where(part == 0), models, "toxic")
    # rows with nearly the same ratio become one point, so few come back however many there are
    near = held.groupBy((F.col("toxic") == 1).cast("double").alias("y"), F.round(F.col("ratio") * CURVE_STEPS).alias("step"))
    rows = near.agg(F.avg("ratio").alias("x"), F.count("*").alias("n")).orderBy("y", "step").toPandas()
    if rows["y"].nunique() == 2:
        models.slope, models.offset = _logistic(*(rows[c].to_numpy(float) for c in ("x", "y", "n")))
    return models


def _logistic(x: np.ndarray, y: np.ndarray, n: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a one-variable logistic curve by damped Newton steps; a point counts ``n`` times."""
    weight = n / n.sum()
    scale = max(float(np.sqrt(weight @ (x - weight @ x) ** 2)), 1e-9)
    design = np.stack((x / scale, np.ones_like(x)), axis=1)
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        gradient = design.T @ (weight * (y - p)) - 1e-3 * beta * [1, 0]
        curve = (design * (weight * p * (1 - p))[:, None]).T @ design + 1e-3 * np.eye(2)
        beta += np.clip(np.linalg.solve(curve, gradient), -2, 2)
    return float(beta[0] / scale), float(beta[1])


def score_toxicity(docs: DataFrame, models: ClassModels) -> DataFrame:
    """Every row's probability of being toxic: (doc_id, score, predicted).

    The whole text counts.  Null and empty texts have ratio 0 and get the
    curve's value there.  Equal texts get equal scores; an empty table gives
    an empty result.
    """
    rated = log_ratio_per_word(docs, models, "doc_id")
    score = 1 / (1 + F.exp(-(F.col("ratio") * models.slope + models.offset)))
    return rated.select("doc_id", score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))
