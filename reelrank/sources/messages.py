"""Live rating messages: ``userId|movieId|rate|epochMillis[|more...]``, user first.

The same decoding expressions serve a static table and a streaming source, so
a stream and a batch over the same messages yield the same events.  The event
id is the delivery id (stable on replay), never a generated number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from reelrank.functions.parsing import epoch_millis, field, finite_double, first_failure, int32, parse_once

MESSAGE_SCHEMA = StructType(
    [
        StructField("msg_id", LongType(), False),
        StructField("topic", StringType(), False),
        StructField("kafka_partition", IntegerType(), False),
        StructField("kafka_offset", LongType(), False),
        StructField("value", StringType(), True),
        StructField("kafka_ts", TimestampType(), False),
    ]
)

TOPICS = ("ratings", "ratings-mobile")


def _message_columns(parts: Column) -> dict[str, Column]:
    user, item = int32(field(parts, 0)), int32(field(parts, 1))
    rating, millis = finite_double(field(parts, 2)), epoch_millis(field(parts, 3))
    reason = first_failure(
        [
            ("null", parts.isNull()),
            ("fields", F.size(parts) < 4),
            ("user", user.isNull()),
            ("item", item.isNull()),
            ("rating", rating.isNull()),
            ("time", millis.isNull()),
        ]
    )
    return {"user_id": user, "item_id": item, "rating": rating, "millis": millis, "reason": reason}


def classify_messages(messages: DataFrame) -> DataFrame:
    """Every message with decoded fields and ``reason`` (NULL when valid)."""
    return parse_once(messages, messages.columns, F.split("value", r"\|", -1), _message_columns)


def decode_rating_events(messages: DataFrame) -> DataFrame:
    """Valid messages as typed events.

    Columns: ``event_id, topic, user_id, item_id, rating, ts, received_at``.
    Re-deliveries stay separate rows; ``ts`` is the event time in UTC.
    """
    return typed_events(classify_messages(messages))


def store_messages(messages: DataFrame, path: str) -> DataFrame:
    """Decode every message once into the new folder ``path`` and return what is stored there, malformed ones with their ``reason``."""
    text = F.when(F.col("reason").isNotNull(), F.col("value"))
    classify_messages(messages).withColumn("value", text).write.mode("errorifexists").parquet(path)
    return messages.sparkSession.read.parquet(path)


def typed_events(classified: DataFrame) -> DataFrame:
    """The valid ones of classified messages, as typed events."""
    return (
        classified.where(F.col("reason").isNull())
        .select(
            F.col("msg_id").alias("event_id"),
            "topic",
            "user_id",
            "item_id",
            "rating",
            F.timestamp_millis("millis").alias("ts"),
            F.col("kafka_ts").alias("received_at"),
        )
    )


def rating_message_rejects(messages: DataFrame) -> DataFrame:
    """Messages that cannot be decoded, with delivery coordinates and reason."""
    return (
        classify_messages(messages)
        .where(F.col("reason").isNotNull())
        .select("msg_id", "topic", "kafka_partition", "kafka_offset", "value", "reason")
    )


def read_message_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet", max_files: int = 1) -> DataFrame:
    """Messages as a streaming DataFrame over Parquet files in ``folder``.

    Stands in for the message broker in tests and replays; a Kafka source
    (``spark.readStream.format("kafka")``) produces the same columns through
    :func:`kafka_to_messages`.
    """
    return (
        spark.readStream.schema(MESSAGE_SCHEMA)
        .option("pathGlobFilter", file_glob)
        .option("maxFilesPerTrigger", max_files)
        .parquet(folder)
    )


def kafka_to_messages(kafka: DataFrame, topics: list[str]) -> DataFrame:
    """Map the Kafka source's columns onto the message schema.

    ``msg_id`` must be unique and stable on replay.  It packs the topic's place
    in ``topics`` (keep their order between runs), the partition (below 32,768)
    and the offset (below 2**40).  A message beyond these limits or of another
    topic fails the query, as its id could repeat one in use.
    """
    place = F.array_position(F.array(*[F.lit(t) for t in topics]), F.col("topic")) - 1
    packed = place * F.lit(1 << 55) + F.col("partition").cast("long") * F.lit(1 << 40) + F.col("offset")
    fits = place.between(0, 255) & F.col("partition").between(0, (1 << 15) - 1) & F.col("offset").between(0, (1 << 40) - 1)
    return kafka.select(
        F.when(fits, packed).otherwise(F.raise_error(F.lit("message id out of range")).cast("long")).alias("msg_id"),
        F.col("topic"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("kafka_ts"),
    )


def read_kafka_messages(spark: SparkSession, bootstrap_servers: str, topics: list[str], **options: str) -> DataFrame:
    """Live messages from Kafka as a stream with the message columns.

    Needs the Spark Kafka connector on the classpath; offsets are tracked by
    the streaming checkpoint of whichever query consumes the stream.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topics))
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    return kafka_to_messages(reader.load(), topics)


def read_rating_stream(messages: DataFrame, topic: str = "ratings") -> DataFrame:
    """One topic's messages, value kept byte for byte with delivery coordinates."""
    return messages.where(F.col("topic") == topic).select(
        "msg_id", "kafka_partition", "kafka_offset", "value", "kafka_ts"
    )


def union_streams(*streams: DataFrame) -> DataFrame:
    """UNION ALL of several message streams; duplicates across topics stay."""
    out = streams[0]
    for s in streams[1:]:
        out = out.unionByName(s)
    return out
