"""Shared helpers: DuckDB views over a folder of tables and row comparison."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

from pyspark.sql import functions as F

from reelrank.operators.similarity import OFFLINE_THRESHOLD, cosine
from reelrank.sources.tables import TABLES


def data_dir(scale: str) -> str:
    """Folder of one scale factor under TEST_DATA_DIR (for example 'sf0.01')."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every raw table of ``folder`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        r = round(v, places)
        return 0.0 if r == 0 else r
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(timespec="milliseconds")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(_norm(x, places) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item(), places)
    return v


def canonical(rows, places: int = 12) -> list:
    out = [tuple(_norm(x, places) for x in r) for r in rows]
    return sorted(out, key=lambda r: repr(_coarse(r)))


def _coarse(v):
    if isinstance(v, float):
        return round(v, 3)
    if isinstance(v, tuple):
        return tuple(_coarse(x) for x in v)
    return v


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def spark_rows(df, columns=None):
    if columns:
        df = df.select(*columns)
    return df.collect()


def assert_same_rows(spark_df, con, sql: str, rel: float = 1e-9):
    """Spark result equals the SQL result as a multiset, columns in Spark's order.

    Doubles are compared with a relative tolerance, since sums may add in a
    different order.
    """
    cols = spark_df.columns
    got = canonical(spark_rows(spark_df))
    want = canonical(con.execute(f"SELECT {', '.join(cols)} FROM ({sql})").fetchall())
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs sql {len(want)}"
    diff = [(a, b) for a, b in zip(got, want) if not _close(a, b, rel)]
    assert not diff, f"{len(diff)} rows differ, first: {diff[:3]}"


def assert_rows_close(got_rows, want_rows, rel: float = 1e-9):
    """Two collections of rows are equal as multisets, doubles within ``rel``."""
    got, want = canonical(got_rows), canonical(want_rows)
    assert len(got) == len(want), f"row counts differ: {len(got)} vs {len(want)}"
    diff = [(a, b) for a, b in zip(got, want) if not _close(a, b, rel)]
    assert not diff, f"{len(diff)} rows differ, first: {diff[:3]}"


def brute_force_similarity(vectors, threshold: float = OFFLINE_THRESHOLD, inclusive: bool = True):
    """Every pair compared by a self-join with array expressions: slow, only for small test inputs."""
    a = vectors.select(F.col("id").alias("item_a"), F.col("features").alias("fa"))
    b = vectors.select(F.col("id").alias("item_b"), F.col("features").alias("fb"))
    pairs = a.join(b, F.col("item_a") < F.col("item_b")).select("item_a", "item_b", cosine(F.col("fa"), F.col("fb")).alias("sim"))
    passed = F.col("sim") >= threshold if inclusive else F.col("sim") > threshold
    half = pairs.where(passed)
    return half.unionByName(half.select(F.col("item_b").alias("item_a"), F.col("item_a").alias("item_b"), "sim"))
