"""Stored rating history: exported documents ``{userId, movieId, rate, timestamp}``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.parsing import INT32_MAX, INT32_MIN


def read_history(records: DataFrame) -> DataFrame:
    """Usable history rows ``(record_id, user_id, item_id, rating, ts)``.

    Documents lacking a field the scorer needs, or with an id beyond 32 bits,
    are dropped; repeated documents keep their own rows.
    """
    ok = (
        F.col("user_id").isNotNull()
        & F.col("movie_id").isNotNull()
        & F.col("rate").isNotNull()
        & F.col("ts_millis").isNotNull()
        & F.col("user_id").between(INT32_MIN, INT32_MAX)
        & F.col("movie_id").between(INT32_MIN, INT32_MAX)
    )
    return records.where(ok).select(
        "record_id",
        F.col("user_id").cast("int").alias("user_id"),
        F.col("movie_id").cast("int").alias("item_id"),
        F.col("rate").cast("double").alias("rating"),
        F.timestamp_millis("ts_millis").alias("ts"),
    )


def with_written_back(records: DataFrame, written: DataFrame) -> DataFrame:
    """Exported documents and written-back ratings as one table of documents, which the scorer can read."""
    columns = ["record_id", "user_id", "movie_id", "rate", "ts_millis"]
    back = written.withColumn("record_id", F.format_string("event-%020d", "event_id"))
    return records.select(*columns).unionByName(back.select(*columns))


def history_to_documents(events: DataFrame, *keep: str) -> DataFrame:
    """Events in the stored-document layout, for writing ratings back to history."""
    return events.select(
        *keep,
        "event_id",
        F.col("user_id").cast("long").alias("user_id"),
        F.col("item_id").cast("long").alias("movie_id"),
        F.col("rating").alias("rate"),
        F.unix_millis("ts").alias("ts_millis"),
    )
