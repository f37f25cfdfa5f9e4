"""The two text indexes the online scorer loads.

* neighbour index: ``movieId:n1,n2,...`` -- ranked neighbour ids per movie
* similarity index: ``movieId:n1,s1 n2,s2 ...`` -- stored similarities per movie

Both are parsed with Spark expressions over the whole file.  When one movie id
has several valid lines the line with the largest ``line_no`` wins (a reader
that builds a map from the file keeps the last one).  Line order carries no
other meaning in a distributed read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.parsing import field, finite_double, int32, strip_ws


def classify_index_lines(lines: DataFrame, kind: str) -> DataFrame:
    """Lines with ``blank``, ``item_id`` (when the id parses), ``valid`` and ``entries``."""
    t = lines.select("line_no", "line", strip_ws(F.col("line")).alias("_t"))
    has_colon = F.instr("_t", ":") > 0
    head = F.when(has_colon, F.substring_index("_t", ":", 1))
    tail = F.when(has_colon, F.expr("substr(_t, instr(_t, ':') + 1)"))
    item_id = int32(strip_ws(head))
    strict_id = int32(head)
    if kind == "neighbor":
        entries = F.transform(F.split(tail, ",", -1), lambda s: int32(s))
        entries_ok = F.forall(entries, lambda e: e.isNotNull())
    else:
        entries = F.transform(
            F.split(tail, " ", -1),
            lambda p: F.struct(
                F.when(F.size(F.split(p, ",", -1)) == 2, int32(field(F.split(p, ",", -1), 0))).alias("item_b"),
                F.when(F.size(F.split(p, ",", -1)) == 2, finite_double(field(F.split(p, ",", -1), 1))).alias("sim"),
            ),
        )
        entries_ok = F.forall(entries, lambda e: e["item_b"].isNotNull() & e["sim"].isNotNull())
    valid = has_colon & strict_id.isNotNull() & (F.length(tail) > 0) & entries_ok
    return t.select(
        "line_no",
        "line",
        (F.length("_t") == 0).alias("blank"),
        item_id.alias("item_id"),
        F.coalesce(valid, F.lit(False)).alias("valid"),
        entries.alias("entries"),
    )


def _winning_lines(classified: DataFrame) -> DataFrame:
    """One row per movie id: the entries of its valid line with the largest line_no."""
    return (
        classified.where("valid")
        .groupBy("item_id")
        .agg(F.max_by("entries", "line_no").alias("entries"))
    )


def parse_neighbor_lists(lines: DataFrame) -> DataFrame:
    """Ranked neighbours ``(item_id, rank, neighbor_id)``, keeping list order.

    A neighbour listed twice keeps its first position; ranks close up to 1..n.
    """
    win = _winning_lines(classify_index_lines(lines, "neighbor"))
    return win.select("item_id", F.posexplode(F.array_distinct("entries")).alias("pos", "neighbor_id")).select(
        "item_id", (F.col("pos") + 1).alias("rank"), "neighbor_id"
    )


def parse_similarity_lists(lines: DataFrame) -> DataFrame:
    """Stored pairs ``(item_a, item_b, sim)`` exactly as stored (not mirrored).

    Within a line a repeated neighbour keeps its last value.
    """
    win = _winning_lines(classify_index_lines(lines, "similarity"))
    pairs = win.select(
        F.col("item_id").alias("item_a"), F.posexplode("entries").alias("pos", "p")
    ).select("item_a", F.col("p.item_b").alias("item_b"), F.col("p.sim").alias("sim"), "pos")
    return pairs.groupBy("item_a", "item_b").agg(F.max_by("sim", "pos").alias("sim"))


def lookup_edges(stored: DataFrame) -> DataFrame:
    """The pairs the online lookup can see: stored under the smaller id for the larger."""
    return stored.where(F.col("item_a") < F.col("item_b")).select(
        F.col("item_a").alias("lo"), F.col("item_b").alias("hi"), "sim"
    )


def _rejects(lines: DataFrame, kind: str) -> DataFrame:
    c = classify_index_lines(lines, kind).where(~F.col("blank"))
    newest = F.max(F.when(F.col("valid"), F.col("line_no"))).over(Window.partitionBy("item_id"))
    reason = (
        F.when(~F.col("valid"), F.lit("malformed"))
        .when(F.col("line_no") < newest, F.lit("superseded"))
    )
    return c.select(
        F.lit(kind).alias("file"), "line_no", "line", "item_id", reason.alias("reason")
    ).where(F.col("reason").isNotNull())


def serving_file_rejects(neighbor_lines: DataFrame, similarity_lines: DataFrame) -> DataFrame:
    """Non-blank lines of either index that a loader would not use, with a reason."""
    return _rejects(neighbor_lines, "neighbor").unionByName(_rejects(similarity_lines, "similarity"))
