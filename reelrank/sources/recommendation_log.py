"""The recommendation log: records ``{userId, recommending, timedelay}``.

``recommending`` is ``movieId,score|movieId,score|...``; the empty string means
the scorer found nothing.  The record id's first 8 hex characters are the
write time in epoch seconds, and record ids compare as text in write order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.parsing import field, finite_double, int32

ITEMS_TYPE = "array<struct<item_id:int,score:double>>"


def written_at(record_id: str = "record_id"):
    """Write time encoded in the first 8 hex characters of a record id."""
    return F.timestamp_seconds(F.conv(F.substring(record_id, 1, 8), 16, 10).cast("bigint"))


def parse_items(text):
    """``'m,s|m,s'`` as ``array<struct<item_id, score>>`` in written order; '' gives []."""
    entries = F.transform(
        F.split(text, r"\|", -1),
        lambda p: F.struct(
            int32(field(F.split(p, ",", -1), 0)).alias("item_id"),
            finite_double(field(F.split(p, ",", -1), 1)).alias("score"),
        ),
    )
    return F.when(text == "", F.array().cast(ITEMS_TYPE)).otherwise(entries)


def parse_prior_recommendations(log: DataFrame) -> DataFrame:
    """One row per recommended movie: ``(record_id, position, user_id, item_id, score, written_at)``."""
    return (
        log.where(F.col("recommending") != "")
        .select(
            "record_id",
            "user_id",
            F.posexplode(F.split("recommending", r"\|", -1)).alias("pos", "pair"),
            written_at().alias("written_at"),
        )
        .select(
            "record_id",
            (F.col("pos") + 1).alias("position"),
            "user_id",
            int32(field(F.split("pair", ",", -1), 0)).alias("item_id"),
            finite_double(field(F.split("pair", ",", -1), 1)).alias("score"),
            "written_at",
        )
    )


def latest_recommendations(log: DataFrame) -> DataFrame:
    """Each user's newest record (largest record id) with its parsed list."""
    newest = log.groupBy("user_id").agg(
        F.max_by(F.struct("record_id", "recommending", "timedelay"), "record_id").alias("r")
    )
    return newest.select(
        "user_id",
        F.col("r.record_id").alias("record_id"),
        parse_items(F.col("r.recommending")).alias("items"),
        F.col("r.timedelay").alias("timedelay"),
    )
