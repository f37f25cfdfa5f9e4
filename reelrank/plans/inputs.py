"""Reader jobs: each raw table parsed into its typed form, or its rejected rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.session import run_folder
from reelrank.sources import messages, ratings, recommendation_log, serving_files
from reelrank.sources.tables import Tables


def parse_rating_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed ratings of every valid line of both rating files, item and user swapped into place."""
    return ratings.parse_rating_lines(Tables(spark, folder).raw("rating_lines"), f"{run_folder(spark, 'rating-lines')}/lines")


def rating_line_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Rating lines that do not parse, with the first failing check."""
    return ratings.rating_line_rejects(Tables(spark, folder).raw("rating_lines"))


def decode_rating_events(spark: SparkSession, folder: str) -> DataFrame:
    """Live messages decoded into typed events keyed by their delivery id."""
    return messages.decode_rating_events(Tables(spark, folder).raw("rating_messages"))


def rating_message_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Live messages that cannot be decoded, with delivery coordinates and reason."""
    return messages.rating_message_rejects(Tables(spark, folder).raw("rating_messages"))


def read_history(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rating history with coerced types."""
    return Tables(spark, folder).history()


def parse_neighbor_lists(spark: SparkSession, folder: str) -> DataFrame:
    """The neighbour index file as ranked neighbours."""
    return Tables(spark, folder).neighbors()


def parse_similarity_lists(spark: SparkSession, folder: str) -> DataFrame:
    """The similarity index file as stored item-pair similarities."""
    return Tables(spark, folder).stored_similarity()


def serving_file_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Index-file lines a loader would reject or override."""
    t = Tables(spark, folder)
    return serving_files.serving_file_rejects(t.raw("neighbor_lines"), t.raw("similarity_lines"))


def parse_prior_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """The stored recommendation log flattened to one row per recommended movie."""
    return recommendation_log.parse_prior_recommendations(Tables(spark, folder).raw("prior_recommendations"))


def latest_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's most recently written recommendation list."""
    return recommendation_log.latest_recommendations(Tables(spark, folder).raw("prior_recommendations"))
