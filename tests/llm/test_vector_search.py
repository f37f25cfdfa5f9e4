"""Exact inner-product search against all products."""

import math
import random

import pytest

from helpers import data_dir
from reelrank.llm.vector_search import top_inner_products, whole_vectors


def plain_search(rows, step, k=10):
    whole = [(i, [math.floor(x * 1024) for x in v]) for i, v in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for q in sorted({i for i, _ in whole if i % step == 0}):
        query = next(v for i, v in whole if i == q)
        scores = sorted((-sum(a * b for a, b in zip(query, v)), i) for i, v in whole if i != q)
        out += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:k])]
    return out


def found(vectors, step):
    whole = whole_vectors(vectors)
    return sorted(tuple(r) for r in top_inner_products(whole, whole.where(f"vec_id % {step} = 0")).collect())


def test_whole_table(spark):
    vectors = spark.read.parquet(f"{data_dir('sf0.01')}/embeddings.parquet").select("vec_id", "embedding")
    assert found(vectors, 100) == plain_search([tuple(r) for r in vectors.collect()], 100)


@pytest.mark.parametrize("n", [0, 3, 400])
def test_odd_vectors(spark, n):
    rng = random.Random(n)
    # many ties, vectors of very different length, and rows that take no part
    rows = [(i, [rng.choice([-1.0, 0.0, 0.5]) * 10 ** rng.randrange(3) for _ in range(6)]) for i in range(n)]
    rows += [(1000, None), (1010, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (1020, [float("nan")] * 6), (None, [1.0] * 6), (1030, [float("inf")] * 6)]
    vectors = spark.createDataFrame([(*r, 1.0) for r in rows], "vec_id long, embedding array<float>, norm double").repartition(4)
    assert found(vectors, 10) == plain_search(rows, 10)
