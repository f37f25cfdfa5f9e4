"""Removal of repeated lines against a plain pass over all lines."""

from collections import defaultdict

import pytest

from corpus_rows import documents, odd_texts
from helpers import data_dir
from reelrank.llm.line_dedup import drop_repeated_lines, kept_lines, pack_bitmap

BLANKS = " \t\n\x0b\x0c\r"


def key_of(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(BLANKS))


def plain_result(rows, length=40, documents=5):
    holders = defaultdict(set)
    order = lambda doc: -(1 << 63) if doc is None else doc
    for doc, text in rows:
        for line in (text or "").split("\n"):
            holders[key_of(line)].add(order(doc))
    out = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        stays = [x for x in lines if len(key_of(x)) < length or len(holders[key_of(x)]) < documents or max(holders[key_of(x)]) == order(doc)]
        out.append((doc, None if text is None else "\n".join(stays), len(lines), len(lines) - len(stays)))
    return sorted(out, key=str)


def found(df):
    return sorted(((r.doc_id, r.text, r.n_lines, r.n_dropped) for r in df.collect()), key=str)


def test_odd_documents(spark):
    result = found(drop_repeated_lines(documents(spark)))
    assert result == plain_result(odd_texts())
    assert sum(r[3] for r in result) > 0


def test_whole_table(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet").select("doc_id", "text")
    assert found(drop_repeated_lines(docs)) == plain_result([tuple(r) for r in docs.collect()])


def test_a_line_in_every_document_over_many_partitions(spark):
    line = "a line that every single document of this table holds"
    rows = [(i, f"{line}\nown {i}\n{line}" if i % 3 else line) for i in range(700)]
    assert found(drop_repeated_lines(documents(spark, rows).repartition(16))) == plain_result(rows)


@pytest.mark.parametrize("dropped", [[0], [1, 5], [3, 4, 90]])
def test_bitmap_round_trip(dropped):
    lines = [f"line {i}" for i in range(100)]
    assert kept_lines("\n".join(lines), pack_bitmap(dropped)).split("\n") == [x for i, x in enumerate(lines) if i not in dropped]


def test_empty_table(spark):
    assert drop_repeated_lines(documents(spark, [])).count() == 0
