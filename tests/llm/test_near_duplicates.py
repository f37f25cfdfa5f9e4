"""Near-duplicate components against a comparison of all pairs."""

import random

import pytest

from corpus_rows import documents, odd_texts, sentence, words
from helpers import data_dir
from reelrank.llm.near_duplicates import keep_one_of_each, near_duplicate_groups


def shingles(text):
    w = words("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, min(len(w), 1)))}


def plain_components(rows):
    """(doc_id, set size, component) of every row, from all pairs."""
    sets, root = [shingles(t) for _, t in rows], list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 100 * min(len(a), len(b)) >= 80 * max(len(a), len(b)) and 100 * len(a & b) >= 80 * len(a | b):
                root[find(i)] = find(j)
    ids = {}
    for i, (doc, _) in enumerate(rows):
        ids.setdefault(find(i), []).append(doc)
    least = {k: min((x for x in v if x is not None), default=None) for k, v in ids.items()}
    return sorted(((doc, len(sets[i]), least[find(i)]) for i, (doc, _) in enumerate(rows)), key=str)


def found(df):
    return sorted(((r.doc_id, r.n_shingles, r.component_id) for r in df.collect()), key=str)


def test_odd_documents(spark):
    assert found(near_duplicate_groups(documents(spark))) == plain_components(odd_texts())


def test_whole_table(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet").select("doc_id", "text")
    assert found(near_duplicate_groups(docs)) == plain_components([tuple(r) for r in docs.collect()])


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_edits_around_the_threshold(spark, seed):
    rng = random.Random(seed)
    shared = sentence(rng, 60)
    rows = []
    for family in range(12):
        base = sentence(rng, rng.choice([4, 6, 12, 60, 150])).split()
        for _ in range(8):
            text = list(base)
            for _ in range(rng.randrange(4)):
                text[rng.randrange(len(text))] = f"e{rng.randrange(50)}"
            rows.append((len(rows), " ".join(text[rng.randrange(3) :]) + (f" {shared}" if family % 3 == 0 else "")))
    assert found(near_duplicate_groups(documents(spark, rows))) == plain_components(rows)


def test_one_document_of_each_component_stays(spark):
    docs = documents(spark)
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    rows = odd_texts()
    wordless = sum(not words(t) for _, t in rows)
    components = {c for _, n, c in plain_components(rows) if n}
    left = kept.collect()
    assert {r.doc_id for r in left if words(r.text)} == components
    assert len(left) == len(components) + wordless


def test_empty_table(spark):
    assert near_duplicate_groups(documents(spark, [])).count() == 0
    assert keep_one_of_each(documents(spark, [])).count() == 0
