"""Parsers agree with a brute-force Python reading of the rules on generated input.

All lines and messages here are generated for the test.
"""

import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from reelrank.sources.messages import classify_messages
from reelrank.sources.ratings import classify_rating_lines

INT = re.compile(r"-?[0-9]+")
DEC = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def int32(s):
    if s is None or not INT.fullmatch(s):
        return None
    v = int(s)
    return v if -(2**31) <= v < 2**31 else None


def decimal(s):
    if s is None or not DEC.fullmatch(s):
        return None
    v = float(s)
    return v if math.isfinite(v) else None


def millis(s):
    if s is None or not INT.fullmatch(s):
        return None
    v = int(s)
    return v if abs(v) <= 9_223_372_036_854_775 else None


def line_reason(line):
    parts = line.strip(" \t\r\n").split(",")
    if len(parts) < 3:
        return "fields"
    if int32(parts[1]) is None:
        return "user"
    if int32(parts[0]) is None:
        return "item"
    if decimal(parts[2]) is None:
        return "rating"
    return None


def message_reason(value):
    if value is None:
        return "null"
    parts = value.split("|")
    if len(parts) < 4:
        return "fields"
    for name, check, text in (("user", int32, parts[0]), ("item", int32, parts[1]), ("rating", decimal, parts[2]), ("time", millis, parts[3])):
        if check(text) is None:
            return name
    return None


pieces = st.one_of(
    st.integers(-(2**33), 2**33).map(str),
    st.sampled_from(["", " ", "\t", "x", "4.5", "4.5.0", "NaN", "1e3", "-0", "007", ".5", "5.", "+3", "1e999", "\r"]),
    st.text(alphabet="0123456789-.,|: \tabc", max_size=6),
)
lines = st.lists(pieces, min_size=0, max_size=5).flatmap(lambda ps: st.sampled_from([",".join(ps), " " + ",".join(ps) + "\r\n"]))
values = st.one_of(st.none(), st.lists(pieces, min_size=0, max_size=5).map("|".join))


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(lines, min_size=1, max_size=60))
def test_rating_line_reasons(spark, batch):
    df = spark.createDataFrame([(i, "train", s) for i, s in enumerate(batch)], "line_id bigint, file string, line string")
    got = {r.line_id: (r.reason, r.user_id, r.item_id, r.rating) for r in classify_rating_lines(df).collect()}
    for i, s in enumerate(batch):
        reason = line_reason(s)
        assert got[i][0] == reason, (s, got[i])
        if reason is None:
            parts = s.strip(" \t\r\n").split(",")
            assert got[i][1:] == (int32(parts[1]), int32(parts[0]), decimal(parts[2]))


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(values, min_size=1, max_size=60))
def test_message_reasons(spark, batch):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([(i, s) for i, s in enumerate(batch)], "msg_id bigint, value string").select(
        "msg_id", F.lit("ratings").alias("topic"), F.lit(0).alias("kafka_partition"), F.col("msg_id").alias("kafka_offset"), "value", F.current_timestamp().alias("kafka_ts")
    )
    got = {r.msg_id: r.reason for r in classify_messages(df).collect()}
    for i, s in enumerate(batch):
        assert got[i] == message_reason(s), (s, got[i])
