"""Small made-up documents with odd rows, and the plain rules that results are compared with."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, row long, `_hash` string"


def words(text: str | None) -> list[str]:
    return WORD.findall(text or "")


def sentence(rng: random.Random, n: int, vocabulary: int = 400) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


def odd_texts() -> list[tuple[int | None, str | None]]:
    """(doc_id, text) with nulls, empty and blank texts, copies, near copies, ties and one long text."""
    rng = random.Random(5)
    base = sentence(rng, 120)
    near = base.replace(" ", "  ", 3).upper() + " one more word"
    line = "This very line is found in a good many documents."
    rows: list[tuple[int | None, str | None]] = [
        (1, None), (2, ""), (3, " \t\n \r\n"), (4, "one two"), (5, "ONE  two"), (6, base), (7, near), (8, base), (8, base), (None, base), (None, None),
        (9, "a b c a b c a b c"), (10, "\n".join(["x y z"] * 4 + ["", "  "])), (11, "#tag $5 | <b> & 100%"), (12, "café über \U0001f600    "), (13, sentence(rng, 30_000)),
        (-4, "negative ids are ids"), (0, "zero too"),
    ]
    rows += [(20 + i, f"{sentence(rng, 60)}\n  {line if i % 2 else line.upper()}\t\n{sentence(rng, 9)}\n{line}") for i in range(8)]
    rows += [(40 + i, f"{sentence(rng, i)}\n\n{'short line'}") for i in range(12)]
    # a chain: each text is close to the next, the ends are not close to each other
    chain = sentence(rng, 200).split()
    rows += [(60 + i, " ".join(chain[i * 9 : i * 9 + 110])) for i in range(8)]
    return rows


def documents(spark: SparkSession, rows: list[tuple[int | None, str | None]] | None = None) -> DataFrame:
    """A documents table with extra columns whose names operators use themselves."""
    sources = ["web", "books", None, "News"]
    rows = odd_texts() if rows is None else rows
    full = [(i, t, "en", sources[0 if k % 3 == 0 else k % 4], len(t or ""), 7, 7, "x") for k, (i, t) in enumerate(rows)]
    return spark.createDataFrame(full, SCHEMA).repartition(3)
