"""The trie of conversation prefixes, with figures of every subtree.

Conversations that begin with the same turns share the nodes of these turns.
What a node's whole subtree holds is found by the Euler-tour technique: an
enter and an exit arc for each node form one long list through the trie, the
list is ranked in parallel, and the difference of running sums at a node's two
arcs is the sum over its subtree, however deep or wide it is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.text import materialize, word_count
from reelrank.operators.ordinals import running_counts

ARCS_PER_TASK = 1 << 16
LANES = ("p0", "p1", "p2", "p3")
NODE = ("depth", *LANES)
NOTHING = hashlib.sha256(b"").hexdigest()


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """Every turn with marks of the sequence that it ends: (conv_id, depth, words, last, before_*, p*).

    The marks add up a hash of each turn and its place, in four lanes of 31
    bits, so that running sums over a long conversation can be shared out.
    """
    said = [F.coalesce(F.col(c), F.lit("")) for c in ("role", "text")]
    rows = turns.where("conv_id IS NOT NULL").select("conv_id", "turn", F.xxhash64(*said).alias("one"), F.xxhash64(F.lit("second"), *said).alias("two"), word_count(said[1]).alias("words"))
    placed = running_counts(materialize(rows), "conv_id", ["turn", "one", "two"], {"depth": F.lit(True)})
    lanes = [F.xxhash64(F.lit(i), "depth", "one", "two").bitwiseAND((1 << 31) - 1).alias(f"own_{p}") for i, p in enumerate(LANES)]
    summed = running_counts(placed.select("conv_id", "depth", "words", *lanes), "conv_id", ["depth"], {p: F.col(f"own_{p}") for p in LANES})
    return summed.select("conv_id", (F.col("depth") + 1).alias("depth"), "words", *(F.col(p).alias(f"before_{p}") for p in LANES), *((F.col(p) + F.col(f"own_{p}")).alias(p) for p in LANES))


def trie_nodes(prefixes: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each different sequence of first turns, the empty one included, numbered by first member and depth.

    Gives (no, conv_id, depth, n_convs, words, parent_no, parent_conv_id) and the marks.
    """
    same = lambda c: F.min(c).alias(c)
    nodes = prefixes.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), same("words"), *(same(f"before_{p}") for p in LANES))
    zero = lambda names: [F.lit(0).cast("long").alias(c) for c in names]
    root = conversations.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    nodes = nodes.unionByName(root.select("*", *zero([*NODE, "words"]), *(F.lit(None).cast("long").alias(f"before_{p}") for p in LANES)))
    nodes = running_counts(nodes.withColumn("all", F.lit(0)), "all", ["conv_id", "depth"], {"no": F.lit(True)}).drop("all")
    parents = nodes.select(F.col("no").alias("parent_no"), F.col("conv_id").alias("parent_conv_id"), (F.col("depth") + 1).alias("depth"), *(F.col(p).alias(f"before_{p}") for p in LANES))
    return materialize(nodes.join(parents, ["depth", *(f"before_{p}" for p in LANES)], "left").drop(*(f"before_{p}" for p in LANES)))


def tour(nodes: DataFrame) -> DataFrame:
    """The arcs of the tour with the one that follows: (id, next); a node enters as 2 * no and exits as 2 * no + 1."""
    children = running_counts(nodes.where("parent_no IS NOT NULL").select("no", "parent_no"), "parent_no", ["no"], {"at": F.lit(True)})
    sibling = children.select("parent_no", (F.col("at") - 1).alias("at"), F.col("no").alias("sibling"))
    after = children.join(sibling, ["parent_no", "at"], "left").select("no", "sibling")
    first = children.where("at = 0").select(F.col("parent_no").alias("no"), F.col("no").alias("child"))
    linked = nodes.select("no", "parent_no").join(first, "no", "left").join(after, "no", "left")
    enter, leave = lambda c: 2 * F.col(c), lambda c: 2 * F.col(c) + 1
    arc = lambda here, *there: F.struct(here.alias("id"), F.coalesce(*there).alias("next"))
    return linked.select(F.inline(F.array(arc(enter("no"), enter("child"), leave("no")), arc(leave("no"), enter("sibling"), leave("parent_no")))))


def _walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shorten the walks inside one part of the list: each arc learns where its walk entered the part and how far back."""
    table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
    if table is None or not table.num_rows:
        return
    ids, following, gap = (table.column(c).to_numpy() for c in ("id", "next", "gap"))
    order = np.argsort(ids)
    ids, following, gap = ids[order], following[order], gap[order]
    at = np.minimum(np.searchsorted(ids, following), len(ids) - 1)
    inside = ids[at] == following
    back, off = np.arange(len(ids)), np.zeros(len(ids), np.int64)
    back[at[inside]], off[at[inside]] = np.flatnonzero(inside), gap[inside]
    while (back[back] != back).any():
        off, back = off + off[back], back[back]
    out_next, out_gap = np.full(len(ids), -1), np.zeros(len(ids), np.int64)
    last = np.flatnonzero(~inside)
    out_next[back[last]], out_gap[back[last]] = following[last], off[last] + gap[last]
    yield pa.record_batch({"id": ids, "entry": ids[back], "off": off, "next": out_next, "gap": out_gap})


def _splice(arcs: DataFrame, seed: int) -> DataFrame:
    """Take arcs out of the list that come up tails behind one that comes up heads; for lists without any local order."""
    coin = lambda c: F.pmod(F.xxhash64(c, F.lit(seed)), F.lit(2))
    gone = arcs.select(F.col("id").alias("gone"), F.col("next").alias("then"), F.col("gap").alias("more")).where(coin("gone") == 1)
    pairs = materialize(arcs.where(coin("id") == 0).join(gone, F.col("next") == F.col("gone")))
    kept = arcs.join(pairs.select(F.col("gone").alias("id")), "id", "left_anti").join(pairs.select("id", "then", "more"), "id", "left")
    kept = kept.select("id", F.col("id").alias("entry"), F.lit(0).cast("long").alias("off"), F.coalesce("then", "next").alias("next"), (F.col("gap") + F.coalesce("more", F.lit(0))).alias("gap"))
    return kept.union(pairs.select("gone", "id", "gap", F.lit(-1).cast("long"), F.lit(0).cast("long")))


def rank_list(arcs: DataFrame, per_task: int = ARCS_PER_TASK) -> DataFrame:
    """The place of every arc in the list that starts at the one no other leads to: (id, place), from 0.

    Each round cuts the arcs by id into parts of bounded size and keeps only
    those by which the list enters a part.  Neighbours in the list mostly have
    near ids, so few rounds are needed; where they don't, arcs are spliced out
    at random instead.  The places then spread back through the rounds.
    """
    left = materialize(arcs.select("id", F.coalesce("next", F.lit(-1)).alias("next"), F.lit(1).cast("long").alias("gap")))
    n, rounds, stuck = left.count(), [], False
    if not n:
        return left.select("id", F.lit(0).cast("long").alias("place"))
    while True:
        if stuck:
            step = _splice(left, len(rounds))
        else:
            parts = left.repartitionByRange(-(-n // per_task), "id") if n > per_task else left.repartition(1)
            step = parts.mapInArrow(_walk, "id long, entry long, off long, next long, gap long")
        rounds.append(materialize(step))
        left = rounds[-1].where("id = entry").select("id", "next", "gap")
        before, n = n, left.count()
        if n == 1:
            break
        stuck = not stuck and 4 * n > 3 * before
    places = left.select("id", F.lit(0).cast("long").alias("place"))
    for step in reversed(rounds):
        entries = places.select(F.col("id").alias("entry"), "place")
        places = materialize(step.join(entries, "entry").select("id", (F.col("place") + F.col("off")).alias("place")))
    return places


def subtree_sums(nodes: DataFrame, places: DataFrame, values: dict[str, Column]) -> DataFrame:
    """The sum of each value over every node's subtree: (no, values)."""
    arcs = places.select((F.col("id") / 2).cast("long").alias("no"), (F.col("id") % 2 == 1).alias("leaves_node"), "place", F.lit(0).alias("all"))
    arcs = arcs.join(nodes.select("no", *(v.cast("long").alias(k) for k, v in values.items())), "no")
    own = {f"sum_{k}": F.when(~F.col("leaves_node"), F.col(k)) for k in values}
    summed = running_counts(arcs, "all", ["place"], own)
    signed = lambda k: F.sum(F.when(F.col("leaves_node"), F.col(f"sum_{k}")).otherwise(-F.col(f"sum_{k}"))).alias(k)
    return summed.groupBy("no").agg(*map(signed, values))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined ids of each run of equal marks, read as a stream."""
    names = [*NODE, "ends_sha256"]
    mark, digest = None, None
    for batch in batches:
        done = []
        keys = np.stack([c.to_numpy() for c in batch.columns[:-1]], axis=1)
        cuts = np.flatnonzero(np.concatenate(([True], (keys[1:] != keys[:-1]).any(1)))) if len(keys) else []
        for a, b in zip(cuts, [*cuts[1:], len(keys)]):
            key, ids = tuple(keys[a].tolist()), ",".join(map(str, batch.columns[-1].slice(a, b - a).to_pylist()))
            if key == mark:
                digest.update(b"," + ids.encode())
                continue
            if digest:
                done.append((*mark, digest.hexdigest()))
            mark, digest = key, hashlib.sha256(ids.encode())
        if done:
            yield pa.record_batch([pa.array(c) for c in zip(*done)], names)
    if digest:
        yield pa.record_batch([pa.array([v]) for v in (*mark, digest.hexdigest())], names)


def end_digests(prefixes: DataFrame, conversations: DataFrame) -> DataFrame:
    """For each node where conversations end, the SHA-256 of their ids in ascending order, joined by commas.

    A node's ids pass through one task, as the checksum needs them in turn, but they are never held together.
    """
    ends = prefixes.groupBy("conv_id").agg(F.max_by(F.struct(*NODE), "depth").alias("end"))
    ends = conversations.join(ends, "conv_id", "left").select(*(F.coalesce(F.col(f"end.{c}"), F.lit(0)).alias(c) for c in NODE), "conv_id")
    kinds = ", ".join(f"{c} long" for c in NODE)
    return ends.repartition(*NODE).sortWithinPartitions(*NODE, "conv_id").mapInArrow(_digests, f"{kinds}, ends_sha256 string")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every node of the trie of ``turns`` (conv_id, turn, role, text).

    Gives (conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves,
    saved_tokens, ends_sha256).  A node is a sequence of first turns and is
    named by its smallest member and its depth; the root has depth 0.
    ``saved_tokens`` are the words that its subtree says once instead of once
    for each conversation.

    Turns are taken in order of ``turn``, nulls first, and equal ones by a hash
    of what is said.  Null roles and texts are empty.  Rows without conv_id
    take no part.  ``conversations`` (conv_id) adds conversations without turns.
    Without any conversation the result is empty.
    """
    prefixes = materialize(turn_prefixes(turns))
    known = prefixes.select("conv_id")
    if conversations is not None:
        known = known.union(conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long")))
    known = materialize(known.distinct())
    nodes = trie_nodes(prefixes, known)
    children = nodes.where("parent_no IS NOT NULL").groupBy(F.col("parent_no").alias("no")).agg(F.count("*").alias("n_children"))
    nodes = materialize(nodes.join(children, "no", "left").fillna(0, ["n_children"]))
    sums = subtree_sums(nodes, rank_list(tour(nodes)), {"n_leaves": F.col("n_children") == 0, "saved_tokens": (F.col("n_convs") - 1) * F.col("words")})
    full = nodes.join(sums, "no").join(end_digests(prefixes, known), list(NODE), "left")
    return full.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(NOTHING)).alias("ends_sha256"))
