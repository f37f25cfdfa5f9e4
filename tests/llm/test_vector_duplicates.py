"""Near-duplicate vectors against all pairs."""

import math
import random

import numpy as np
import pytest

from helpers import data_dir
from reelrank.llm import vector_duplicates
from reelrank.llm.vector_duplicates import forest, near_duplicate_vectors


def all_pairs(rows, min_cosine=0.93):
    """Expected (vec_id, n_links, component_id, kept) of (vec_id, vector, label) rows."""
    unit = []
    for _, v, label in rows:
        fine = label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v) and any(v)
        unit.append(np.array(v, float) / math.hypot(*v) if fine else None)
    linked = [[j for j in range(len(rows)) if j != i and unit[i] is not None and unit[j] is not None and rows[i][2] == rows[j][2] and unit[i] @ unit[j] >= min_cosine] for i in range(len(rows))]
    out, seen = {}, set()
    for start in range(len(rows)):
        if start in seen:
            continue
        group, front = {start}, [start]
        while front:
            new = set(linked[front.pop()]) - group
            group |= new
            front += new
        seen |= group
        low = min((rows[i][0] for i in group if rows[i][0] is not None), default=None)
        out |= {i: (rows[i][0], len(linked[i]), low, rows[i][0] == low) for i in group}
    return sorted(out.values(), key=str)


def found(spark, rows, **options):
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(3)
    return sorted((tuple(r) for r in near_duplicate_vectors(table, **options).collect()), key=str)


def cloud(seed, n, spread, groups=6, width=3):
    """Vectors around a few directions, close enough for chains of links, and half of them around one."""
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 1) for _ in range(width)] for _ in range(groups)]
    pick = lambda: centres[0] if rng.random() < 0.5 else rng.choice(centres)
    return [(i, [x + rng.gauss(0, spread) for x in pick()], rng.choice([1, 1, 1, 2])) for i in range(n)]


@pytest.mark.parametrize("seed,spread", [(1, 0.02), (2, 0.15), (3, 0.5)])
def test_cells_and_cores_find_every_link(spark, seed, spread):
    rows = cloud(seed, 300, spread)
    assert found(spark, rows, block=20) == all_pairs(rows)


def test_odd_vectors(spark):
    rows = [(1, None, 1), (2, [], 1), (3, [0.0, 0.0], 1), (4, [1.0, None], 1), (5, [float("nan"), 1.0], 1), (6, [1.0, 0.1], None), (7, [1.0, 0.1], None)]
    rows += [(8, [1.0, 0.1], 1), (8, [1.0, 0.1], 1), (None, [2.0, 0.2], 1), (9, [1e200, 1e199], 1), (10, [1.0, 0.1], 2), (None, None, None), (-3, [-1.0, -0.1], 1)]
    big = {9: [1.0, 0.1]}  # the plain version has no scaling
    assert found(spark, rows) == all_pairs([(i, big.get(i, v), k) for i, v, k in rows])
    assert found(spark, []) == []


def test_whole_table(spark):
    table = spark.read.parquet(f"{data_dir('sf0.01')}/embeddings.parquet").select("vec_id", "embedding", "label")
    expected = all_pairs([tuple(r) for r in table.collect()])
    assert sorted((tuple(r) for r in near_duplicate_vectors(table, block=32).collect()), key=str) == expected


def test_forest_connects_what_links_connect():
    rng = np.random.default_rng(4)
    linked = rng.random((40, 50)) < 0.03
    a, b = forest(linked)
    assert linked[a, b].all() and len(a) < 90
    reach = lambda pairs: np.linalg.matrix_power(np.eye(90) + pairs, 90) > 0
    grid = np.zeros((90, 90))
    grid[:40, 40:] = linked
    tree = np.zeros((90, 90))
    tree[a, 40 + b] = 1
    assert (reach(grid + grid.T) == reach(tree + tree.T)).all()


def test_pivots_are_apart_and_start_with_the_densest():
    points = vector_duplicates.units(np.array([[1, 0], [0, 1], [0.01, 1], [0.02, 1], [1, 1]], float))
    pivots = vector_duplicates.choose_pivots(points, 3, 0.37)
    assert len(pivots) == 3 and pivots[0][1] > 0.99
