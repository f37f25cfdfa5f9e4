"""Shards of equal bytes: sizes, gapless slots, and whole results."""

from collections import defaultdict

import pytest

from corpus_rows import documents, odd_texts, sentence
from helpers import data_dir
from reelrank.llm.sharding import shard_by_bytes


def check_law(rows, shards, tolerance):
    """Each shard is near an equal share and numbers its rows from 0."""
    sizes, slots, ends = defaultdict(int), defaultdict(list), {}
    for r in rows:
        assert r.size == len((r.text or "").encode()) + 1
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
    for found in slots.values():
        assert sorted(found) == list(range(len(found)))
    total, largest = sum(sizes.values()), max(r.size for r in rows)
    for shard in range(shards):
        assert abs(sizes[shard] - total / shards) <= 2 * (tolerance * total / shards + largest), (shard, sizes)


def test_odd_documents(spark):
    placed = shard_by_bytes(documents(spark), 4).collect()
    assert len(placed) == len(odd_texts())
    check_law(placed, 4, 0.005)


def test_whole_table(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    placed = shard_by_bytes(docs).select("doc_id", "text", "size", "shard", "slot").collect()
    assert len(placed) == docs.count()
    check_law(placed, 16, 0.005)


def test_large_group_of_equal_texts_is_cut(spark):
    import random

    rng = random.Random(2)
    rows = [(i, "the same text in every row") for i in range(900)] + [(1000 + i, sentence(rng, 5)) for i in range(900)]
    placed = shard_by_bytes(documents(spark, rows), 8).collect()
    check_law(placed, 8, 0.005)


def test_equal_texts_share_a_shard(spark):
    docs = documents(spark, [(i, f"text {i // 3} " * 4) for i in range(3000)])
    found = defaultdict(set)
    for r in shard_by_bytes(docs, 4, 0.02).collect():
        found[r.text].add(r.shard)
    assert all(len(s) == 1 for s in found.values())


@pytest.mark.parametrize("rows", [[], [(None, None)], [(1, "a")] * 40])
def test_tables_that_cannot_be_cut(spark, rows):
    placed = shard_by_bytes(documents(spark, rows), 4).collect()
    assert len(placed) == len(rows)
    assert sorted(r.slot for r in placed) == list(range(len(rows)))
