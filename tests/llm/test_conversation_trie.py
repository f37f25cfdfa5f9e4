"""The conversation trie against a plain one, and list ranking of lists without local order."""

import hashlib
import random
from collections import defaultdict

import pytest

from reelrank.llm.conversation_trie import conversation_trie, rank_list


def plain_trie(talks):
    """Expected rows for {conv_id: [(role, text), ...]}."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in sorted(talks.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
        ends[tuple(turns)].append(conv)
    out = []
    for node, convs in members.items():
        below = [x for x in members if x[: len(node)] == node]
        childless = [x for x in below if not any(len(y) == len(x) + 1 and y[: len(x)] == x for y in below)]
        saved = sum((len(members[x]) - 1) * len(x[-1][1].split()) for x in below if x)
        children = sum(len(x) == len(node) + 1 for x in below)
        digest = hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest()
        out.append((convs[0], len(node), members[node[:-1]][0] if node else None, len(convs), children, len(childless), saved, digest))
    return sorted(out, key=str)


def found(spark, rows, lone=None):
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string").repartition(3)
    extra = spark.createDataFrame([(i,) for i in lone], "conv_id long") if lone else None
    return sorted((tuple(r) for r in conversation_trie(turns, extra).collect()), key=str)


@pytest.mark.parametrize("seed", [1, 2])
def test_against_a_plain_trie(spark, seed):
    rng = random.Random(seed)
    talks = {rng.randrange(10**6): [(rng.choice(["user", "bot"]), rng.choice(["hello there", "yes", "", "what is it now"])) for _ in range(rng.randrange(1, 6))] for _ in range(120)}
    long = [("user", f"turn {i}") for i in range(300)]
    talks |= {5: long, 6: long[:150], 7: long[:150] + [("bot", "another way")]}
    rows = [(c, t, role, text, "x") for c, turns in talks.items() for t, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    assert found(spark, rows, lone=[-8, 5]) == plain_trie(talks | {-8: []})


def test_odd_rows(spark):
    rows = [(1, 2, None, "b c", "x"), (1, None, "user", None, "x"), (2, 0, "user", "", "x"), (None, 1, "user", "lost", "x")]
    assert found(spark, rows) == plain_trie({1: [("user", ""), ("", "b c")], 2: [("user", "")]})
    assert found(spark, []) == []


@pytest.mark.parametrize("order", ["near", "random"])
def test_rank_list_in_parts(spark, order):
    ids = list(range(3000))
    if order == "random":
        random.Random(3).shuffle(ids)
    arcs = spark.createDataFrame(list(zip(ids, [*ids[1:], None])), "id long, next long").repartition(4)
    assert sorted((r.place, r.id) for r in rank_list(arcs, per_task=500).collect()) == list(enumerate(ids))
