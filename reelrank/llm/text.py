"""Words of a text: column expressions for Spark SQL, and hashed words for Arrow batches.

A word is a maximal run of characters other than space, tab, newline,
vertical tab, form feed and carriage return.  A null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.session import checkpoint_root, run_folder

REMOVE_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BROADCAST_ROWS = 1 << 19
SPACES = r"[\x20\x09-\x0D]+"

_WORD_BASE = 0x9E3779B97F4A7C15
_SLICE_BYTES = 1 << 21


def words(text: Column) -> Column:
    """The words of a text, in order; an empty array for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def word_count(text: Column) -> Column:
    """The number of words, as a long."""
    return F.size(words(text)).cast("long")


def bind(value: Column, body) -> Column:
    """``body(value)`` with the value computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def whole_row(table: DataFrame, *without: str) -> Column:
    """All columns but the named ones as one struct, so that working columns clash with none of them."""
    return F.struct(*[F.col(f"`{c}`") for c in table.columns if c.lower() not in without]).alias("row")


@contextmanager
def _without_shuffle_files(spark: SparkSession) -> Iterator[None]:
    """Shuffle files of plans made and run in here are removed as soon as their job ends."""
    before = spark.conf.get(REMOVE_SHUFFLE_FILES, "false")
    spark.conf.set(REMOVE_SHUFFLE_FILES, "true")
    try:
        yield
    finally:
        spark.conf.set(REMOVE_SHUFFLE_FILES, before)


def materialize(df: DataFrame) -> DataFrame:
    """The same rows read from files in the shared checkpoint folder, without their lineage.

    Nothing reads the shuffle files behind them again, so these are removed at once.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    with _without_shuffle_files(spark):
        return df.select("*").checkpoint()  # a new plan, which takes up the setting


def compact(df: DataFrame) -> DataFrame:
    """Like :func:`materialize`, in compressed columns: for large tables of numbers."""
    spark, path = df.sparkSession, f"{run_folder(df.sparkSession, 'tables')}/rows"
    with _without_shuffle_files(spark):
        df.select("*").write.parquet(path)
    return spark.read.parquet(path)


def broadcast_small(stored: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """A stored table of two numbers a row, marked for broadcast if it is small.

    Spark doesn't know the size of a stored table and would deal out the other side of a join first.
    """
    return F.broadcast(stored) if stored.count() <= most else stored


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    inverse = pow(_WORD_BASE, -1, 1 << 64)
    up, down = np.full(n + 1, _WORD_BASE, np.uint64), np.full(n + 1, inverse, np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def word_hashes(texts: pa.Array, letters_only: bool = False) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Hash every word of a string array, A-Z folded to a-z, a few MB of text at a time.

    With ``letters_only``, ASCII digits and punctuation separate words too.

    Yields (first row, hashes, bounds): the words of row ``first + k`` are
    ``hashes[bounds[k]:bounds[k + 1]]``.  Rows are never split, so one very
    long text only makes its own slice larger.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    fold = np.arange(256, dtype=np.uint64) + np.uint64(1)
    fold[65:91] += np.uint64(32)
    blank = np.zeros(256, bool)
    blank[[32, *range(9, 14)]] = True
    if letters_only:
        blank[[c for c in range(128) if not chr(c).isalpha()]] = True
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + _SLICE_BYTES, "right")) - 1)
        at = offsets[first : last + 1] - offsets[first]
        raw = data[offsets[first] : offsets[last]]
        inside = ~blank[raw]
        edge = np.zeros(len(raw) + 1, bool)
        edge[at] = True
        start = np.flatnonzero(inside & (edge[:-1] | ~np.concatenate(([False], inside[:-1]))))
        end = np.flatnonzero(inside & (edge[1:] | ~np.concatenate((inside[1:], [False])))) + 1
        up, down = _powers(max(2 * _SLICE_BYTES, 1 << int(len(raw)).bit_length()))
        total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(fold[raw] * up[: len(raw)], dtype=np.uint64)))
        yield first, mix((total[end] - total[start]) * down[start]), np.searchsorted(start, at)
        first = last
