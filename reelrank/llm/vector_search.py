"""Exact top-k inner products over norm-sorted vectors.

Vectors are rotated so that their first coordinates carry most of the length.
A task takes its vectors from the longest down.  A query is done when its
length times the next vector's can no longer reach its k-th best score; before
that, the product of the first coordinates plus that of the two remaining
lengths bounds a score from above, and only what passes is multiplied out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.llm.text import materialize

K = 10
SCALE = 1024
QUERY_BLOCK = 4096
LONGEST = 1024
SLICE = 256
PAIRS = 1 << 16
HEAD_SHARE = 4
SLACK = 1e-9


def whole_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """(vec_id, vector, norm) with components floor(scale * x) of all usable rows.

    Rows without an id, without a vector or with a null or non-finite component
    take no part.
    """
    x = F.transform("embedding", lambda v: v.cast("double"))
    fine = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    whole = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & fine)
    whole = whole.select("vec_id", F.transform(x, lambda v: F.floor(v * scale)).alias("vector"))
    return whole.withColumn("norm", F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, v: a + v.cast("double") * v)))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Rows of whole numbers; shorter vectors are filled up with zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    if len(lengths) and (lengths == width).all():
        return column.flatten().to_numpy().reshape(-1, width)
    out = np.zeros((len(column), width), np.int64)
    for i, row in enumerate(column):
        out[i, : len(row)] = row.as_py()
    return out


def rotation(vectors: DataFrame, width: int) -> np.ndarray:
    """Directions by descending share of the vectors' length, from their second moments."""

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            x = _matrix(batch.column(0), width).astype(float)
            total += x.T @ x
        yield pa.record_batch({"cell": np.arange(width * width, dtype=np.int32), "v": total.ravel()})

    cells = vectors.select("vector").mapInArrow(moments, "cell int, v double").groupBy("cell").agg(F.sum("v").alias("v")).collect()
    total = np.zeros(width * width)
    for r in cells:  # width squared at most
        total[r.cell] = r.v
    return np.linalg.eigh(total.reshape(width, width))[1][:, ::-1]


@dataclass
class QueryBlock:
    """Queries with their rotated heads, remaining lengths and k-th best scores so far."""

    ids: np.ndarray
    vectors: np.ndarray
    turn: np.ndarray
    k: int
    least: np.ndarray

    def __post_init__(self) -> None:
        self.head, self.rest, self.norm = split_lengths(self.vectors, self.turn)

    def search(self, ids: np.ndarray, vectors: np.ndarray, best: tuple, least: np.ndarray) -> tuple:
        """Merge a batch, longest vectors first, into ``best`` (query, score, id) and raise ``least``."""
        head, rest, norm = split_lengths(vectors, self.turn)
        on = np.flatnonzero(self.norm * norm.max(initial=0) * (1 + SLACK) + SLACK >= least)
        if not len(on):
            return best
        bound = self.head[on] @ head.T + self.rest[on, None] * rest
        bound += SLACK * (self.norm[on, None] * norm + 1)
        q, v = np.nonzero(bound >= least[on, None])
        q = on[q]
        other = self.ids[q] != ids[v]
        q, v = q[other], v[other]
        score = np.empty(len(q), np.int64)
        for at in range(0, len(q), PAIRS):  # ties can let all pairs through
            part = slice(at, at + PAIRS)
            score[part] = np.einsum("ij,ij->i", self.vectors[q[part]], vectors[v[part]])
        q, score, found = (np.concatenate(x) for x in zip(best, (q, score, ids[v])))
        order = np.lexsort((found, -score, q))
        q, score, found = q[order], score[order], found[order]
        place = np.arange(len(q)) - np.searchsorted(q, q)
        last = place == self.k - 1
        least[q[last]] = np.maximum(least[q[last]], score[last])
        top = place < self.k
        return q[top], score[top], found[top]


def split_lengths(vectors: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first rotated coordinates, the length of the rest, and the whole length."""
    turned = vectors @ turn
    cut = max(1, turned.shape[1] // HEAD_SHARE)
    return turned[:, :cut], np.linalg.norm(turned[:, cut:], axis=1), np.linalg.norm(turned, axis=1)


def nothing() -> tuple:
    return tuple(np.zeros(0, np.int64) for _ in range(3))


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = K) -> DataFrame:
    """Each query's k best inner products: (query_id, rank, vec_id, score), ties to the smaller vec_id.

    Both tables hold (vec_id, vector, norm) of ``whole_vectors``.  A row never
    matches a query of its own vec_id.  Repeated queries count once; repeated
    vectors are candidates each for itself.  Scores must fit in a long.  Queries
    are broadcast in blocks of bounded size, each searched in one pass over the
    vectors.  Without queries or vectors the result is empty.
    """
    spark = vectors.sparkSession
    vectors = materialize(vectors.sortWithinPartitions(F.desc("norm")))
    queries = materialize(queries.dropDuplicates(["vec_id"]))
    width = max(1, vectors.agg(F.max(F.size("vector"))).first()[0] or 1, queries.agg(F.max(F.size("vector"))).first()[0] or 1)
    turn = rotation(vectors, width)
    longest = vectors.orderBy(F.desc("norm"), "vec_id").limit(LONGEST).select("vec_id", "vector").toArrow()
    blocks = -(-queries.count() // QUERY_BLOCK)
    found = spark.createDataFrame([], "query_id long, vec_id long, score long")
    for block in range(blocks):
        part = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).select("vec_id", "vector").toArrow()
        if part.num_rows:
            found = found.union(_search_block(vectors, _query_block(part, longest, turn, k)))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _columns(table: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    table = table.combine_chunks()
    ids = table.column(0).to_numpy()
    return ids, np.concatenate([_matrix(c, width) for c in table.column(1).chunks]) if len(ids) else np.zeros((0, width), np.int64)


def _query_block(part: pa.Table, longest: pa.Table, turn: np.ndarray, k: int) -> QueryBlock:
    """Queries whose scores with the longest vectors already set what others must reach."""
    ids, vectors = _columns(part, len(turn))
    block = QueryBlock(ids, vectors, turn, k, np.full(len(ids), -np.inf))
    best, (other, rows) = nothing(), _columns(longest, len(turn))
    for at in range(0, len(other), SLICE):
        best = block.search(other[at : at + SLICE], rows[at : at + SLICE], best, block.least)
    return block


def _search_block(vectors: DataFrame, block: QueryBlock) -> DataFrame:
    shared = vectors.sparkSession.sparkContext.broadcast(block)  # about QUERY_BLOCK queries

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, best = shared.value, nothing()
        least = queries.least.copy()
        for batch in batches:
            ids, rows = batch.column(0).to_numpy(), _matrix(batch.column(1), len(queries.turn))
            for at in range(0, len(ids), SLICE):
                best = queries.search(ids[at : at + SLICE], rows[at : at + SLICE], best, least)
        yield pa.record_batch({"query_id": queries.ids[best[0]], "vec_id": best[2], "score": best[1]})

    return vectors.select("vec_id", "vector").mapInArrow(search, "query_id long, vec_id long, score long")
