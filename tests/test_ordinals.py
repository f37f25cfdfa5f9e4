"""Running counts against a plain per-key window, with one key holding most rows.

All keys and values below are made up for the tests.
"""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from reelrank.operators.ordinals import running_counts


def _rows(seed: int):
    rnd = random.Random(seed)
    rows = []
    for i in range(600):
        key = 7 if rnd.random() < 0.6 else rnd.randint(1, 12)
        ts = None if rnd.random() < 0.05 else rnd.randint(0, 30)
        flag = None if rnd.random() < 0.1 else rnd.random() < 0.4
        rows.append((key, ts, i, flag))
    return rows


@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_running_counts_match_window(spark, partitions):
    df = spark.createDataFrame(_rows(partitions), "k int, ts int, uid int, flag boolean")
    got = running_counts(
        df, "k", ["ts", "uid"], {"n_flag": F.col("flag"), "n_all": F.lit(True)}, partitions=partitions
    )
    w = Window.partitionBy("k").orderBy("ts", "uid").rowsBetween(Window.unboundedPreceding, -1)
    want = df.select(
        "k",
        "ts",
        "uid",
        "flag",
        F.coalesce(F.sum(F.coalesce(F.col("flag").cast("long"), F.lit(0))).over(w), F.lit(0)).alias("n_flag"),
        F.coalesce(F.count("*").over(w), F.lit(0)).alias("n_all"),
    )
    assert sorted(got.collect(), key=lambda r: r.uid) == sorted(want.collect(), key=lambda r: r.uid)


def test_hot_key_spans_several_chunks(spark):
    df = spark.createDataFrame(_rows(3), "k int, ts int, uid int, flag boolean")
    chunks = (
        df.repartitionByRange(16, "k", "ts", "uid")
        .where(F.col("k") == 7)
        .select(F.spark_partition_id().alias("p"))
        .distinct()
        .count()
    )
    assert chunks > 3
