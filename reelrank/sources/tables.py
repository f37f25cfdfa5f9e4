"""Loading the recommender's raw tables from a folder of Parquet files.

Each table is one ``<name>.parquet`` under the folder.  Reads are lazy and
columnar: projections and filters added later reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.session import checkpoint_root
from reelrank.sources.history import read_history
from reelrank.sources.messages import decode_rating_events
from reelrank.sources.ratings import valid_ratings
from reelrank.sources.serving_files import lookup_edges, parse_neighbor_lists, parse_similarity_lists

TABLES = (
    "rating_lines",
    "rating_messages",
    "rating_records",
    "movie_factors",
    "user_factors",
    "neighbor_lines",
    "similarity_lines",
    "prior_recommendations",
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The raw table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


class Tables:
    """Typed views over the raw tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def raw(self, name: str) -> DataFrame:
        return table(self.spark, self.folder, name)

    def ratings(self) -> DataFrame:
        return valid_ratings(self.raw("rating_lines"))

    def events(self, materialize: bool = False) -> DataFrame:
        """Valid live events; with ``materialize`` decoded once into the checkpoint folder.

        A plan that uses the events in several branches (the scoring plan uses
        them six times) would otherwise decode the messages once per branch.
        """
        events = decode_rating_events(self.raw("rating_messages"))
        if materialize:
            checkpoint_root(self.spark)
            events = events.checkpoint(eager=True)
        return events

    def history(self) -> DataFrame:
        return read_history(self.raw("rating_records"))

    def neighbors(self) -> DataFrame:
        return parse_neighbor_lists(self.raw("neighbor_lines"))

    def stored_similarity(self) -> DataFrame:
        return parse_similarity_lists(self.raw("similarity_lines"))

    def lookup(self) -> DataFrame:
        return lookup_edges(self.stored_similarity())
