"""Near-duplicate vectors by an exact metric range join.

Two vectors of a label link when their cosine is high enough, that is when
their unit vectors lie within a distance r of each other.  Large labels are cut
into cells around pivots.  A pivot's core holds the vectors within r / 2 of it:
by the triangle inequality they all link with each other, so a large group of
copies is counted and never compared pair by pair.  All other vectors belong to
the nearest pivot.  The triangle inequality also says which cells a vector near
their border must visit.  Each cell is then joined on its own, in blocks of
bounded size, and returns numbers of links and a forest that connects what is
linked, never the links themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.components import connected_components
from reelrank.llm.text import materialize
from reelrank.llm.vectors import matrix, usable

MIN_COSINE = 0.93
BLOCK = 4096
MOST_PIVOTS = 4096
SAMPLE_PER_PIVOT = 8
SLACK = 1e-9
NO_PIVOT = -1


def units(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length 1; scaled first, so that no square runs out of range."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def distances(cosines: np.ndarray) -> np.ndarray:
    """Distances of unit vectors with these cosines."""
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def choose_pivots(sample: np.ndarray, wanted: int, reach: float) -> np.ndarray:
    """The sampled vectors with most others in their core, no two of them within reach of each other."""
    cosines = sample @ sample.T
    apart = distances(cosines)
    chosen: list[int] = []
    for i in np.argsort(-(apart <= reach / 2).sum(1), kind="stable"):
        if len(chosen) < wanted and not (apart[i, chosen] <= reach).any():
            chosen.append(int(i))
    return sample[chosen]


def find_pivots(vectors: DataFrame, width: int, reach: float, block: int) -> dict[int, np.ndarray]:
    """Pivots of each label with more than a block of vectors, ``MOST_PIVOTS`` at most in all.

    They are chosen from a bounded sample and only decide how the work is cut, never what is found.
    """
    sizes = vectors.groupBy("label").agg(F.count("*").alias("n"))
    cell = max(block, -(-vectors.count() // MOST_PIVOTS))
    large = {r.label: -(-r.n // cell) for r in sizes.where(F.col("n") > cell).collect()}  # MOST_PIVOTS labels at most
    if not large:
        return {}
    order = F.xxhash64("row", F.lit("pivot"))
    rows = vectors.where(F.col("label").isin(list(large))).select("label", "x", order.alias("order"))
    share = min(1.0, SAMPLE_PER_PIVOT * sum(large.values()) / vectors.count())
    sample = rows.where(F.pmod("order", F.lit(1 << 30)) < share * (1 << 30)).drop("order").toArrow().combine_chunks()
    labels = np.array(sample.column(0).to_pylist(), np.int64)
    points = units(matrix(sample.column(1).chunk(0), width)) if len(labels) else np.zeros((0, width))
    found = {k: choose_pivots(points[labels == k], n, reach) for k, n in large.items()}
    return {k: p for k, p in found.items() if len(p)}


def place_vectors(vectors: DataFrame, pivots: dict[int, np.ndarray], width: int, reach: float) -> DataFrame:
    """Every vector in its own cell and in those that it must visit: (label, cell, core, home, row, x).

    A pair of vectors within reach meets in exactly one cell, or is in one
    core.  A core is visited by all others that can reach it, and of two cores
    or two cells the one with the smaller number is visited by the other.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(pivots)  # MOST_PIVOTS vectors at most
    cells = pa.schema([("cell", pa.int32()), ("core", pa.bool_()), ("home", pa.bool_())])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch.column(1).to_numpy()
            alone = ~np.isin(labels, list(shared.value))
            found = [(np.flatnonzero(alone), np.full(alone.sum(), NO_PIVOT), np.zeros(alone.sum(), bool), np.ones(alone.sum(), bool))]
            for label in np.unique(labels[~alone]).tolist():
                at = np.flatnonzero(labels == label)
                away = distances(units(matrix(batch.column(2).take(pa.array(at)), width)) @ shared.value[label].T)
                nearest = away.argmin(1)
                least = away[np.arange(len(at)), nearest]
                inner = least <= reach / 2 - SLACK
                found.append((at, nearest, inner, np.ones(len(at), bool)))
                number = np.arange(away.shape[1])
                to_core = (away <= 1.5 * reach + SLACK) & (number != np.where(inner, nearest, -1)[:, None]) & (~inner[:, None] | (number < nearest[:, None]))
                to_rest = (away - least[:, None] <= 2 * reach + SLACK) & ~inner[:, None] & (number < nearest[:, None])
                for core, visits in ((True, to_core), (False, to_rest)):
                    i, cell = np.nonzero(visits)
                    found.append((at[i], cell, np.full(len(i), core), np.zeros(len(i), bool)))
            i, cell, core, home = (np.concatenate(x) for x in zip(*found))
            rows = batch.take(pa.array(i))
            yield pa.record_batch([*rows.columns, pa.array(cell.astype(np.int32)), pa.array(core), pa.array(home)], schema=pa.schema([*rows.schema, *cells]))

    return vectors.select("row", "label", "x").mapInArrow(place, "row long, label long, x array<double>, cell int, core boolean, home boolean")


def forest(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links (left, right) that connect what all links of a block connect, fewer than it has rows."""
    left_open, right_open = linked.any(1), np.ones(linked.shape[1], bool)
    a, b = [], []
    while left_open.any():
        front = [int(left_open.argmax())]
        left_open[front[0]] = False
        while front:
            i = front.pop()
            new = np.flatnonzero(linked[i] & right_open)
            right_open[new] = False
            a.append(np.full(len(new), i))
            b.append(new)
            for j in new.tolist():
                more = np.flatnonzero(linked[:, j] & left_open)
                left_open[more] = False
                a.append(more)
                b.append(np.full(len(more), j))
                front += more.tolist()
    return (np.concatenate(a), np.concatenate(b)) if a else (np.zeros(0, int),) * 2


def _join_blocks(width: int, min_cosine: float):
    """Number of links and a connecting forest of two blocks, or of one block with itself."""

    def join(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        left, right = (rows[rows["side"] == s] for s in (0, 1))
        same = key[-1]
        right = left if same else right
        names = [x["node"].to_numpy() for x in (left, right)]
        if not len(left) or not len(right):
            return pd.DataFrame({"row": [], "links": [], "a": [], "b": []}, dtype="int64")
        x, y = (units(matrix(pa.array(s["x"], pa.list_(pa.float64())), width)) for s in (left, right))
        linked = np.concatenate([x[i : i + 512] @ y.T >= min_cosine for i in range(0, len(x), 512)])
        if same:
            np.fill_diagonal(linked, False)
        sides = [(left, linked.sum(1))] + ([] if same else [(right, linked.sum(0))])
        counts = [pd.DataFrame({"row": s["row"].to_numpy()[n > 0], "links": n[n > 0]}) for s, n in sides]
        a, b = forest(linked)
        counts.append(pd.DataFrame({"a": names[0][a], "b": names[1][b]}))
        return pd.concat(counts).reindex(columns=["row", "links", "a", "b"]).astype("Int64")

    return join


def near_duplicate_vectors(embeddings: DataFrame, min_cosine: float = MIN_COSINE, block: int = BLOCK) -> DataFrame:
    """Links and component of every row: (vec_id, n_links, component_id, kept).

    Vectors link when their labels are equal and not null and their cosine, in
    double precision, is ``min_cosine`` or more.  ``component_id`` is the
    smallest vec_id that links can reach, and ``kept`` marks the row that has
    it.  Vectors that are null, zero or hold null or non-finite components link
    with nothing.  Shorter vectors are filled up with zeros.  Repeated rows are
    vectors of their own, which link with each other; a null vec_id never names
    a component that has another id.  An empty table gives an empty result.
    """
    reach = float(np.sqrt(2 - 2 * min_cosine))
    label = F.col("label").cast("long").alias("label")
    fine = usable(F.col("embedding")) & F.exists("embedding", lambda v: v != 0) & F.col("label").isNotNull()
    vector = F.when(F.coalesce(fine, F.lit(False)), F.col("embedding").cast("array<double>")).alias("x")
    rows = materialize(embeddings.select("vec_id", label, vector).withColumn("row", F.monotonically_increasing_id()))
    vectors = rows.where("x IS NOT NULL")
    width = vectors.agg(F.max(F.size("x"))).first()[0] or 1

    placed = materialize(place_vectors(vectors, find_pivots(vectors, width, reach, block), width, reach))
    unit = ["label", "cell", "core"]
    sizes = placed.groupBy(*unit).agg(*(F.count(F.when(side, 1)).alias(n) for n, side in (("homes", F.col("home")), ("visits", ~F.col("home")))), F.min(F.when(F.col("home"), F.col("row"))).alias("first"))
    sizes = sizes.withColumns({"a_blocks": F.ceil(F.col("homes") / block), "b_blocks": F.ceil(F.col("visits") / block)})
    # a core is one node of the graph and links with itself throughout
    cores = placed.where("home AND core").join(sizes.where("core"), unit).select("row", F.col("first").alias("node"), (F.col("homes") - 1).alias("links"))
    cores = materialize(cores)
    named = placed.join(cores.select("row", "node"), "row", "left").withColumn("node", F.coalesce("node", "row"))

    # home block i meets every block of visitors, and every home block from i on unless they are a core
    pick = lambda n, seed: F.pmod(F.xxhash64("row", F.lit(seed)), F.greatest(n, F.lit(1)))
    dealt = named.join(sizes, unit).withColumn("own", F.when(F.col("home"), pick(F.col("a_blocks"), "home")).otherwise(pick(F.col("b_blocks"), "visit")))
    upto = lambda n: F.when(n > 0, F.sequence(F.lit(0).cast("long"), n - 1)).otherwise(F.array().cast("array<long>"))
    meet = lambda a, b, visit, side: F.struct(a.alias("a"), b.alias("b"), F.lit(visit).alias("visit"), F.lit(side).alias("side"))
    own = F.col("own")
    with_visitors = F.transform(upto(F.col("b_blocks")), lambda b: meet(own, b, True, 0))
    with_homes = F.transform(upto(F.col("a_blocks")), lambda b: meet(F.least(own, b), F.greatest(own, b), False, F.when(own <= b, 0).otherwise(1)))
    at_home = F.when(F.col("core"), with_visitors).otherwise(F.concat(with_visitors, with_homes))
    visiting = F.transform(upto(F.col("a_blocks")), lambda a: meet(a, own, True, 1))
    dealt = dealt.select(*unit, "row", "node", "x", F.explode(F.when(F.col("home"), at_home).otherwise(visiting)).alias("m")).select(*unit, "row", "node", "x", "m.*")
    key = [*unit, "visit", "a", "b", (~F.col("visit") & (F.col("a") == F.col("b"))).alias("same")]
    joined = materialize(dealt.groupBy(*key).applyInPandas(_join_blocks(width, min_cosine), "row long, links long, a long, b long"))

    links = joined.where("row IS NOT NULL").select("row", "links").union(cores.select("row", "links")).groupBy("row").agg(F.sum("links").alias("links"))
    roots = connected_components(joined.where("a IS NOT NULL").select("a", "b"))
    nodes = rows.select("row", "vec_id").join(links, "row", "left").join(cores.select("row", "node"), "row", "left").withColumn("node", F.coalesce("node", "row"))
    nodes = materialize(nodes.join(roots, "node", "left").select("vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), F.coalesce("root", "node").alias("root")))
    smallest = nodes.groupBy("root").agg(F.min("vec_id").alias("component_id"))
    return nodes.join(smallest, "root").select("vec_id", "n_links", "component_id", F.coalesce(F.col("vec_id") == F.col("component_id"), F.col("component_id").isNull()).alias("kept"))
