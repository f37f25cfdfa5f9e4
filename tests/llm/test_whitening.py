"""Whitening against a plain eigendecomposition."""

import math
import random

import numpy as np
import pytest

from helpers import data_dir
from reelrank.llm.whitening import one_sided_jacobi, pivoted_cholesky, whiten


@pytest.mark.parametrize("width,rank", [(1, 1), (2, 2), (7, 3), (33, 33)])
def test_factor_and_rotations(width, rank):
    half = np.random.default_rng(width).normal(size=(width, rank)) * 10.0 ** np.arange(rank)[::-1].clip(0, 2)
    scatter = half @ half.T
    factor = pivoted_cholesky(scatter)
    assert factor.shape[1] == rank and np.allclose(factor @ factor.T, scatter, rtol=1e-12)
    turned = one_sided_jacobi(factor)
    lengths = (turned**2).sum(0)
    assert (np.diff(lengths) <= 0).all() and np.allclose(lengths, np.linalg.svd(half)[1] ** 2, rtol=1e-9)
    assert np.allclose(turned.T @ turned / np.sqrt(np.outer(lengths, lengths)), np.eye(rank), atol=1e-12)


def compare(rows, table, components=8):
    fine = [(i, v) for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    x = np.array([[math.floor(1024 * c) + 100_000 for c in v] for _, v in fine])
    n, sums = len(x), x.sum(0)
    values, directions = np.linalg.eigh(np.cov((x - sums / n).T, bias=True).reshape(x.shape[1], -1))
    values, directions = values[::-1][:components], directions[:, ::-1][:, :components]
    white = (x - sums / n) @ directions / np.sqrt(values)
    deviation = [sum((n * int(a) - int(s)) ** 2 for a, s in zip(row, sums)) for row in x]
    out = whiten(table, components).collect()
    assert {(r.n, r.identity_error < 1e-9) for r in out} == {(n, True)}
    got = sorted((str(r.vec_id), int(r.deviation), r.component, round(abs(r.whitened), 8)) for r in out)
    expected = sorted((str(fine[i][0]), deviation[i], k + 1, round(abs(white[i, k]), 8)) for i in range(n) for k in range(white.shape[1]))
    assert [g[:3] for g in got] == [e[:3] for e in expected]
    assert np.allclose([g[3] for g in got], [e[3] for e in expected], atol=1e-7)
    share = {r.component: r.explained for r in out}
    assert np.allclose([share[k + 1] for k in range(len(values))], values / x.var(0).sum(), rtol=1e-9)
    for k in range(len(values)):  # one sign for all rows
        by_id = {(r.vec_id, int(r.deviation)): r.whitened for r in out if r.component == k + 1}
        signs = {round(by_id[fine[i][0], deviation[i]] / white[i, k]) for i in range(n) if abs(white[i, k]) > 1e-3}
        assert len(signs) == 1


def test_whole_table(spark):
    table = spark.read.parquet(f"{data_dir('sf0.01')}/embeddings.parquet")
    compare([(r.vec_id, r.embedding) for r in table.collect()], table)


def test_odd_vectors(spark):
    rng = random.Random(1)
    rows = [(i, [rng.gauss(0, s) for s in (5, 1, 0.2)]) for i in range(40)]
    rows += [rows[0], (None, [1.0, 2.0, 3.0]), (50, None), (51, [1.0, None, 2.0]), (52, [float("nan")] * 3), (53, [float("-inf")] * 3)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, x string").repartition(3)
    compare([(r.vec_id, r.embedding) for r in table.collect()], table)


def test_tables_without_spread_give_nothing(spark):
    schema = "vec_id long, embedding array<float>"
    for rows in ([], [(1, None)], [(1, [])], [(1, [1.0, 2.0])] * 3):
        assert whiten(spark.createDataFrame(rows, schema)).collect() == []
    # vectors along one line have one component; an enormous entry is limited and breaks nothing
    assert {r.component for r in whiten(spark.createDataFrame([(i, [float(i), 0.0]) for i in range(4)], schema)).collect()} == {1}
    assert len(whiten(spark.createDataFrame([(1, [1e30, 0.0]), (2, [0.0, 1.0]), (3, [0.0, 0.0])], schema)).collect()) == 6
