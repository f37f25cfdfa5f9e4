"""Readers agree with an independent SQL statement of the parsing rules."""

import pytest
from helpers import assert_same_rows, data_dir, duck

from reelrank.sources import sql
from reelrank.sources.history import read_history
from reelrank.sources.messages import decode_rating_events, rating_message_rejects
from reelrank.sources.ratings import rating_line_rejects, valid_ratings
from reelrank.sources.recommendation_log import latest_recommendations, parse_prior_recommendations
from reelrank.sources.serving_files import parse_neighbor_lists, parse_similarity_lists, serving_file_rejects
from reelrank.sources.tables import Tables

CASES = [
    ("rating_lines", valid_ratings, sql.PARSE_RATING_LINES_SQL),
    ("rating_lines", rating_line_rejects, sql.RATING_LINE_REJECTS_SQL),
    ("rating_messages", decode_rating_events, sql.DECODE_RATING_EVENTS_SQL),
    ("rating_messages", rating_message_rejects, sql.RATING_MESSAGE_REJECTS_SQL),
    ("rating_records", read_history, sql.READ_HISTORY_SQL),
    ("neighbor_lines", parse_neighbor_lists, sql.PARSE_NEIGHBOR_LISTS_SQL),
    ("similarity_lines", parse_similarity_lists, sql.PARSE_SIMILARITY_LISTS_SQL),
    ("prior_recommendations", parse_prior_recommendations, sql.PARSE_PRIOR_RECOMMENDATIONS_SQL),
    ("prior_recommendations", latest_recommendations, sql.LATEST_RECOMMENDATIONS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01"])
@pytest.mark.parametrize("table,fn,statement", CASES, ids=[c[1].__name__ for c in CASES])
def test_reader_matches_sql(spark, scale, table, fn, statement):
    t = Tables(spark, data_dir(scale))
    assert_same_rows(fn(t.raw(table)), duck(data_dir(scale)), statement)


def test_serving_file_rejects_match_sql(spark):
    t = Tables(spark, data_dir("sf0.01"))
    got = serving_file_rejects(t.raw("neighbor_lines"), t.raw("similarity_lines"))
    assert_same_rows(got, duck(data_dir("sf0.01")), sql.SERVING_FILE_REJECTS_SQL)


def test_every_line_is_either_parsed_or_rejected(spark):
    t = Tables(spark, data_dir("sf0.01"))
    lines = t.raw("rating_lines")
    assert valid_ratings(lines).count() + rating_line_rejects(lines).count() == lines.count()
    msgs = t.raw("rating_messages")
    assert decode_rating_events(msgs).count() + rating_message_rejects(msgs).count() == msgs.count()
