"""Removing lines that many documents repeat.

Line hashes are range-partitioned and sorted by key, document and position, so
a task streams over them and sees the first occurrence of each key first.  The
range also splits a very common line among tasks; what such tasks must know
about their outermost keys is counted beforehand.  Decisions come back as one
small compressed bitmap for each document, and only then touch the text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.text import materialize, whole_row

MIN_LENGTH = 40
MIN_DOCUMENTS = 5
NO_ID = -(1 << 63)
BLANKS = " \t\n\x0b\f\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def line_key(line: Column) -> Column:
    """What makes two lines equal: the line without outer white space, A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(BLANKS)), UPPER, UPPER.lower())


def sorted_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """Hashes of all lines long enough to count, by key, then from the largest document down."""
    lines = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc"),
        F.xxhash64("text").alias("text_hash"),
        F.posexplode(F.split("text", "\n")).alias("place", "line"),
    )
    lines = lines.select("doc", "text_hash", "place", line_key(F.col("line")).alias("key")).where(F.length("key") >= min_length)
    lines = lines.select(F.xxhash64("key").alias("one"), F.hash("key").alias("two"), "doc", "text_hash", "place")
    order = ["one", "two", F.desc("doc"), "text_hash", "place"]
    return materialize(lines.repartitionByRange(*order).sortWithinPartitions(*order))


def outer_keys(lines: DataFrame) -> dict[tuple[int, int], tuple[int, int]]:
    """Documents and largest document of each partition's first and last key, two keys for a partition at most."""
    key = F.struct("one", "two")
    ends = lines.groupBy(F.spark_partition_id().alias("part")).agg(F.min(key).alias("low"), F.max(key).alias("high"))
    ends = ends.select(F.explode(F.array("low", "high")).alias("k")).select("k.one", "k.two").distinct()
    found = lines.select("one", "two", "doc").join(F.broadcast(ends), ["one", "two"]).distinct()
    totals = found.groupBy("one", "two").agg(F.count("*").alias("docs"), F.max("doc").alias("top"))
    return {(r.one, r.two): (r.docs, r.top) for r in totals.collect()}


def repeated_lines(lines: DataFrame, min_documents: int) -> DataFrame:
    """Places (doc, text_hash, place) of lines that a larger document repeats, for keys of enough documents."""
    outer = lines.sparkSession.sparkContext.broadcast(outer_keys(lines))

    def decide(rows: list[np.ndarray]) -> pa.RecordBatch:
        one, two, doc, text_hash, place = rows
        new = np.ones(len(one), bool)
        new[1:] = (one[1:] != one[:-1]) | (two[1:] != two[:-1])
        starts = np.flatnonzero(new)
        other = new.copy()
        other[1:] |= doc[1:] != doc[:-1]
        docs, top = np.add.reduceat(other.astype(np.int64), starts), doc[starts]
        for i in {0, len(starts) - 1}:
            known = outer.value.get((int(one[starts[i]]), int(two[starts[i]])))
            if known:
                docs[i], top[i] = known
        run = np.cumsum(new) - 1
        drop = (docs[run] >= min_documents) & (doc != top[run])
        return pa.record_batch({"doc": doc[drop], "text_hash": text_hash[drop], "place": place[drop]})

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] | None = None
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            if held is not None:
                rows = [np.concatenate(x) for x in zip(held, rows)]
            held = None
            one, two = rows[:2]
            if (int(one[-1]), int(two[-1])) not in outer.value:  # the last key may go on in the next batch
                at = int(np.flatnonzero((one != one[-1]) | (two != two[-1]))[-1]) + 1 if (one[0], two[0]) != (one[-1], two[-1]) else 0
                held, rows = [x[at:] for x in rows], [x[:at] for x in rows]
            if len(rows[0]):
                yield decide(rows)
        if held is not None:
            yield decide(held)

    return lines.select("one", "two", "doc", "text_hash", "place").mapInArrow(stream, "doc long, text_hash long, place int")


def pack_bitmap(dropped: list[int]) -> bytes:
    """A compressed bitmap with a 1 for each line to keep; it ends with the byte of the last dropped line."""
    keep = np.ones(8 * (max(dropped) // 8 + 1), bool)
    keep[dropped] = False
    return zlib.compress(np.packbits(keep).tobytes())


def kept_lines(text: str, bitmap: bytes) -> str:
    """The text's lines that the bitmap keeps, and all lines beyond its end."""
    lines = text.split("\n")
    keep = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8))
    return "\n".join(line for i, line in enumerate(lines) if i >= len(keep) or keep[i])


def keep_bitmaps(docs: DataFrame, min_length: int = MIN_LENGTH, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """A keep bitmap for each document that loses lines: (doc, text_hash, n_dropped, keep)."""
    pack = F.pandas_udf(lambda places: places.map(lambda x: pack_bitmap(list(x))), "binary")
    places = repeated_lines(sorted_lines(docs, min_length), min_documents).groupBy("doc", "text_hash").agg(F.collect_set("place").alias("places"))
    return places.select("doc", "text_hash", F.size("places").cast("long").alias("n_dropped"), pack("places").alias("keep"))


def drop_repeated_lines(docs: DataFrame, min_length: int = MIN_LENGTH, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """All rows of ``docs`` with repeated lines cut from ``text``, plus n_lines (before) and n_dropped.

    A line key of at least ``min_length`` characters found in at least
    ``min_documents`` documents stays only in the largest doc_id that holds it,
    there with all its lines.  Rows that share a doc_id are one document; null
    ids are one document smaller than all others.  A null text has one empty
    line and stays null.  A text that loses every line becomes empty.  Existing
    columns n_lines and n_dropped are replaced.  An empty table gives an empty
    result.
    """

    def cut(texts: pd.Series, bitmaps: pd.Series) -> pd.Series:
        return pd.Series([None if b is None else kept_lines(t, b) for t, b in zip(texts, bitmaps)], dtype=object)

    rows = docs.select(whole_row(docs, "n_lines", "n_dropped"), F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc"), F.xxhash64("text").alias("text_hash"))
    joined = rows.join(keep_bitmaps(docs, min_length, min_documents), ["doc", "text_hash"], "left")
    # rows that lose nothing send no text to Python
    once = F.pandas_udf(cut, "string").asNondeterministic()  # keeps a later filter on the text from cutting again
    joined = joined.withColumn("cut", once(F.when(F.col("keep").isNotNull(), F.col("row.text")), "keep"))
    text = F.when(F.col("keep").isNull(), F.col("row.text")).otherwise(F.col("cut"))
    n_lines = F.size(F.split(F.coalesce("row.text", F.lit("")), "\n")).cast("long")
    cut_rows = joined.select(F.col("row").withField("text", text).alias("row"), n_lines.alias("n_lines"), F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"))
    return cut_rows.select("row.*", "n_lines", "n_dropped")
