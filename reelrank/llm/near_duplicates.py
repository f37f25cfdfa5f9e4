"""Near-duplicate documents by an exact Jaccard join on word shingles.

A document is the set of its five-word shingles.  Under one global order of
all shingles, two sets that overlap enough share a shingle among their first
few, the prefix.  Documents with the same size and prefix form one group, and
only groups are matched with each other; group pairs that can still reach the
threshold are expanded to their members, whose whole sets are compared.

Copies would make this quadratic, so links are found in two steps.  First each
group is compared with one hub for each shared shingle, which connects most
copies, and then with a few more hubs.  At last pairs are made
only between different components, which is all that the remaining links can
join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.components import connected_components
from reelrank.llm.text import materialize, mix, whole_row, word_hashes

WORDS = 5
MIN_PERCENT = 80
COMMON = 64
HUBS = (1, 16)
COMMON_TABLE = 1 << 20
CHUNK = 1 << 22
BROADCAST_ROWS = 1_000_000


def shingle_sets(texts: pa.Array, words: int = WORDS) -> Iterator[np.ndarray]:
    """Each text's distinct shingle hashes in ascending order.

    A text with fewer words has one shingle, its whole word sequence; one
    without words has none.
    """
    factors = [mix(np.array([i + 1], np.uint64))[0] | np.uint64(1) for i in range(words)]
    for _, hashes, bounds in word_hashes(texts):
        windows = max(len(hashes) - words + 1, 0)
        grams = np.zeros(windows, np.uint64)
        for i, factor in enumerate(factors):
            grams += hashes[i : i + windows] * factor
        grams = mix(grams)
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if b - a >= words:
                yield np.unique(grams[a : b - words + 1])
            elif b > a:
                total = (hashes[a:b] * np.array(factors[: b - a])).sum(dtype=np.uint64, keepdims=True)
                yield mix(total + np.uint64(b - a))
            else:
                yield np.zeros(0, np.uint64)


def common_shingles(docs: DataFrame, least: int = COMMON, most: int = COMMON_TABLE) -> np.ndarray:
    """Sorted hashes of shingles that very many documents share.

    All documents are counted, in chunks; a chunk passes on what it saw more
    than once.  At most ``most`` of the commonest are returned.  They only
    move to the end of the global order, so the table decides how fast the
    join is, never what it finds.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            for grams in shingle_sets(batch.column(0)):
                held.append(grams)
            if sum(map(len, held)) > CHUNK:
                yield repeated(held)
                held = []
        if held:
            yield repeated(held)

    def repeated(held: list[np.ndarray]) -> pa.RecordBatch:
        ordered = np.sort(np.concatenate(held))
        starts = np.flatnonzero(np.concatenate((np.ones(min(len(ordered), 1), bool), ordered[1:] != ordered[:-1])))
        n = np.diff(np.append(starts, len(ordered)))
        return pa.record_batch({"gram": ordered[starts[n > 1]].view(np.int64), "n": n[n > 1].astype(np.int64)})

    counts = docs.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    found = counts.where(F.col("n") >= least).orderBy(F.desc("n"), "gram").limit(most).select("gram").toPandas()
    return np.sort(found["gram"].to_numpy(np.int64).view(np.uint64))


def prefixes(docs: DataFrame, common: np.ndarray) -> DataFrame:
    """Size, set fingerprint and prefix of every document, with a number for each row.

    Gives (row, doc_id, text_hash, n, one, two, prefix_hash, prefix).
    """
    shared = docs.sparkSession.sparkContext.broadcast(common)  # COMMON_TABLE hashes at most
    salt = np.uint64(0x5851F42D4C957F2D)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for grams in shingle_sets(batch.column(2)):
                n = len(grams)
                wanted = n - (MIN_PERCENT * n + 99) // 100 + 1 if n else 0
                last = _is_common(grams, shared.value)
                prefix = grams[~last][:wanted]
                if len(prefix) < wanted:
                    prefix = np.concatenate((prefix, grams[last][: wanted - len(prefix)]))
                place = np.arange(1, len(prefix) + 1, dtype=np.uint64)
                marks = [mix(grams).sum(dtype=np.uint64), mix(grams ^ salt).sum(dtype=np.uint64), mix(prefix * (place | np.uint64(1)) + place).sum(dtype=np.uint64)]
                rows.append((n, *np.array(marks, np.uint64).view(np.int64).tolist(), prefix.view(np.int64)))
            n, one, two, mark, prefix = zip(*rows) if rows else ((),) * 5
            yield pa.record_batch(
                [*batch.columns[:2], pa.array(n, pa.int32()), *(pa.array(x, pa.int64()) for x in (one, two, mark)), pa.array(prefix, pa.list_(pa.int64()))],
                ["doc_id", "text_hash", "n", "one", "two", "prefix_hash", "prefix"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    sets = keyed.mapInArrow(describe, f"doc_id {kind}, text_hash long, n int, one long, two long, prefix_hash long, prefix array<long>")
    return materialize(sets.withColumn("row", F.monotonically_increasing_id()))


def _is_common(grams: np.ndarray, common: np.ndarray) -> np.ndarray:
    if not len(common):
        return np.zeros(len(grams), bool)
    return common[np.minimum(np.searchsorted(common, grams), len(common) - 1)] == grams


def _with_sizes_in_reach(pairs: DataFrame) -> DataFrame:
    return pairs.where(100 * F.least("n_a", "n_b") >= MIN_PERCENT * F.greatest("n_a", "n_b"))


def similar_pairs(docs: DataFrame, sets: DataFrame, pairs: DataFrame) -> DataFrame:
    """Those of the pairs (a, b) of row numbers whose whole shingle sets are similar enough."""
    rows = pairs.select(F.explode(F.array("a", "b")).alias("row")).distinct()
    wanted = materialize(sets.select("row", "doc_id", "text_hash").join(rows, "row"))
    small = wanted.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    wanted = wanted.select("row", F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash"))
    texts = docs.select("doc_id", "text").join(F.broadcast(wanted) if small else wanted, same).select("row", "text")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = [x.view(np.int64) for x in shingle_sets(batch.column(1))]
            yield pa.record_batch([batch.column(0), pa.array(grams, pa.list_(pa.int64()))], ["row", "grams"])

    grams = texts.mapInArrow(describe, "row long, grams array<long>").dropDuplicates(["row"])
    both = pairs.select("a", "b").join(grams.select(F.col("row").alias("a"), F.col("grams").alias("of_a")), "a")
    both = both.join(grams.select(F.col("row").alias("b"), F.col("grams").alias("of_b")), "b")
    sizes = both.select("a", "b", F.size("of_a").alias("n_a"), F.size("of_b").alias("n_b"), F.size(F.array_intersect("of_a", "of_b")).alias("both"))
    return sizes.where(100 * F.col("both") >= MIN_PERCENT * (F.col("n_a") + F.col("n_b") - F.col("both"))).select("a", "b")


def _links(docs: DataFrame, sets: DataFrame, members: DataFrame) -> DataFrame:
    """Links (a, b) between rows with different sets that connect all near duplicates."""
    groups = members.groupBy("n", "prefix_hash").agg(F.min("row").alias("group"), F.count("*").alias("sets"))
    members = materialize(members.join(groups, ["n", "prefix_hash"]).select("row", "group", "n"))
    # each group's prefix, once for all its members
    entries = sets.select("row", "prefix").join(groups.withColumnRenamed("group", "row"), "row")
    entries = entries.select(F.posexplode("prefix").alias("place", "gram"), F.col("row").alias("group"), "n", "sets")
    hubs = entries.groupBy("gram").agg(F.sum("sets").alias("found"), F.min(F.struct("group", "n")).alias("hub")).where("found > 1")
    entries = materialize(entries.join(hubs, "gram").select("gram", "place", "group", "n", "hub"))

    # a group that shares a good part of its prefix with one hub is probably a copy of it
    stars = entries.where("hub.group != group").groupBy(F.col("hub.group").alias("a"), F.col("group").alias("b")).agg(F.count("*").alias("shared"), F.first("hub.n").alias("n_a"), F.first("n").alias("n_b"))
    stars = _with_sizes_in_reach(stars).where(F.col("shared") * 20 >= F.col("n_b")).select("a", "b")
    stars = stars.union(members.where("row != group").select(F.col("group").alias("a"), F.col("row").alias("b")))
    links = materialize(similar_pairs(docs, sets, materialize(stars)))
    entries = entries.select("gram", "place", "group", "n")

    tried = None
    for hubs in (*HUBS, None):
        roots = connected_components(links)
        placed = members.join(roots.withColumnRenamed("node", "row"), "row", "left").select("row", "group", F.coalesce("root", "row").alias("root"))
        rows = entries.join(placed, "group")
        open_ = rows.groupBy("gram").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("found")).where("low != high")
        rows = materialize(rows.join(open_.select("gram", "found"), "gram"))
        left, right = (rows.select("gram", "found", *(F.col(c).alias(f"{c}_{side}") for c in ("row", "root", "place", "n"))) for side in "ab")
        apart = F.col("root_a") < F.col("root_b")
        if hubs:  # some rows of each shingle, about as many whatever its number of rows
            left, apart = left.where(F.pmod(F.xxhash64("row_a", F.lit(hubs)), F.ceil(F.col("found") / hubs)) == 0), F.col("root_a") != F.col("root_b")
        pairs = _pairs_in_reach(left.drop("found"), right.drop("found"), apart)
        if tried is not None:
            pairs = pairs.join(tried, ["a", "b"], "left_anti")
        pairs = materialize(pairs)
        links = materialize(links.union(similar_pairs(docs, sets, pairs)))
        tried = pairs if tried is None else tried.union(pairs)
    return links


def _pairs_in_reach(left: DataFrame, right: DataFrame, apart: Column) -> DataFrame:
    """Pairs (a, b) of rows with a common prefix shingle whose sizes and places still allow enough common ones."""
    both = F.col("n_a") + F.col("n_b")
    # a common shingle this far back in either set is not the first of enough common ones
    early = [(100 + MIN_PERCENT) * (F.col(f"n_{x}") - F.col(f"place_{x}")) >= MIN_PERCENT * both for x in "ab"]
    pairs = left.join(right, "gram").where(apart & early[0] & early[1])
    pairs = pairs.groupBy(F.col("row_a").alias("a"), F.col("row_b").alias("b"), "n_a", "n_b").agg(F.count("*").alias("shared"), F.max("place_a").alias("at_a"), F.max("place_b").alias("at_b"))
    # beyond the last shared place of the prefixes, at most the shorter rest can agree
    reach = F.col("shared") + F.least(F.col("n_a") - F.col("at_a"), F.col("n_b") - F.col("at_b")) - 1
    pairs = pairs.where((100 + MIN_PERCENT) * reach >= MIN_PERCENT * both)
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Every row's component of near duplicates: (doc_id, text_hash, n_shingles, component_id, first).

    Documents link when their shingle sets have a Jaccard similarity of 0.8 or
    more; a component is all that links reach, named by its smallest doc_id.
    Rows without words have no shingles and stand alone.  ``first`` marks one
    row of each component, the one with the smallest doc_id.  Null ids come
    last and never name a component that has another id.  Repeated rows are
    copies of each other.  An empty table gives an empty result.
    """
    sets = prefixes(docs, common_shingles(docs))
    key = ["n", "one", "two"]
    order = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "row")
    copies = sets.where("n > 0").groupBy(*key, "prefix_hash").agg(F.min("row").alias("row"), F.min(order).alias("top"))
    copies = materialize(copies)
    roots = connected_components(_links(docs, sets, copies.select("row", "n", "prefix_hash")))
    copies = copies.join(roots.withColumnRenamed("node", "row"), "row", "left").withColumn("root", F.coalesce("root", "row"))
    tops = copies.groupBy("root").agg(F.min("top").alias("first"))
    copies = copies.join(tops, "root").select(*key, "first")
    out = sets.drop("prefix").join(copies, key, "left")
    alone = F.col("first").isNull()
    return out.select(
        "doc_id",
        "text_hash",
        F.col("n").cast("long").alias("n_shingles"),
        F.when(alone, F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("component_id"),
        (alone | (F.col("first.row") == F.col("row"))).alias("first"),
    )


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The documents without near duplicates: one row of each component stays, unchanged."""
    kept = near_duplicate_groups(docs).where("first").select(F.struct("doc_id", "text_hash").alias("key")).distinct()
    wordless = ~F.coalesce("text", F.lit("")).rlike(r"[^\x20\x09-\x0D]")
    rows = docs.where(~wordless).select(whole_row(docs), F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("key"))
    # rows that repeat both id and text are one document; those without words each stand alone
    found = rows.dropDuplicates(["key"]).join(kept, "key", "left_semi")
    return found.select("row.*").union(docs.where(wordless))
