"""The join-based scoring plan agrees with a per-event SQL statement of the rules."""

import pytest
from helpers import assert_same_rows, data_dir, duck

from reelrank.operators import sql
from reelrank.plans import online

CASES = [
    (online.recent_ratings, sql.RECENT_RATINGS_SQL),
    (online.candidate_items, sql.CANDIDATE_ITEMS_SQL),
    (online.exclude_rated, sql.EXCLUDE_RATED_SQL),
    (online.pair_similarity, sql.PAIR_SIMILARITY_SQL),
    (online.candidate_evidence, sql.CANDIDATE_EVIDENCE_SQL),
    (online.evidence_counts, sql.EVIDENCE_COUNTS_SQL),
    (online.score_candidates, sql.SCORE_CANDIDATES_SQL),
    (online.recommend, sql.RECOMMEND_SQL),
    (online.candidate_funnel, sql.CANDIDATE_FUNNEL_SQL),
    (online.recommend_reference_exclusion, sql.RECOMMEND_REFERENCE_EXCLUSION_SQL),
    (online.recommend_as_of, sql.RECOMMEND_AS_OF_SQL),
]


@pytest.mark.parametrize("fn,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_scoring_matches_sql(spark, fn, statement):
    folder = data_dir("sf0.01")
    assert_same_rows(fn(spark, folder), duck(folder), statement)


def test_no_rated_movie_is_recommended(spark):
    from pyspark.sql import functions as F

    from reelrank.sources.tables import Tables

    folder = data_dir("sf0.01")
    recs = online.recommend(spark, folder)
    offered = recs.select("user_id", F.explode("items").alias("i")).select("user_id", F.col("i.item_id").alias("item_id"))
    rated = Tables(spark, folder).history().select("user_id", "item_id")
    assert offered.join(rated, ["user_id", "item_id"], "left_semi").count() == 0


def test_lists_are_ordered_by_score_then_id(spark):
    folder = data_dir("sf0.01")
    for r in online.recommend(spark, folder).collect():
        keys = [(-i.score, i.item_id) for i in r["items"]]
        assert keys == sorted(keys)
