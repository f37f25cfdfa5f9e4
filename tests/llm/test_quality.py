"""Quality figures against plain counting, and the verdict of the likelihood ratio."""

from collections import Counter

import pytest

from corpus_rows import documents, odd_texts, sentence, words
from helpers import data_dir
from reelrank.llm import quality
from reelrank.llm.quality import quality_rules


def plain_figures(text):
    w, lines = words(text), [line for line in (text or "").split("\n") if words(line)]
    windows = Counter(tuple(w[i : i + 3]) for i in range(len(w) - 2))
    covered = {i + k for i in range(len(w) - 2) if windows[tuple(w[i : i + 3])] > 1 for k in range(3)}
    failed = len(w) < 50 or 100 * len(covered) > 50 * len(w)
    return len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered), failed


NAMES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]


def labels(spark, good):
    return spark.createDataFrame([(i, 1, 0) for i in good] + [(None, 1, 0), (999, None, None)], "doc_id long, quality int, toxic int")


def test_figures_of_odd_documents(spark):
    rated = quality_rules(documents(spark), labels(spark, [6, 13])).collect()
    assert len(rated) == len(odd_texts())
    for r in rated:
        assert tuple(r[n] for n in NAMES) == plain_figures(r.text), r.doc_id
        assert not (r.base_failed and r.kept)


def test_repeats_in_texts_with_more_words_than_places(spark, monkeypatch):
    monkeypatch.setattr(quality, "PLACE_BITS", 5)
    for r in quality_rules(documents(spark), labels(spark, [6, 13])).collect():
        assert r.n_repeat_words == plain_figures(r.text)[4], r.doc_id


def test_figures_of_the_whole_table(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    rated = quality_rules(docs, spark.read.parquet(f"{data_dir('sf0.01')}/labels.parquet")).collect()
    assert len(rated) == docs.count()
    for r in rated:
        assert tuple(r[n] for n in NAMES) == plain_figures(r.text), r.doc_id


def test_text_unlike_the_trusted_one_is_rejected(spark):
    import random

    rng = random.Random(1)
    good = [(i, sentence(rng, 200, 90)) for i in range(60)]
    bad = [(100 + i, " ".join(f"zz{rng.randrange(60)}" for _ in range(200))) for i in range(20)]
    rated = quality_rules(documents(spark, good + bad), labels(spark, range(40)))
    verdict = {r.doc_id: r.kept for r in rated.collect()}
    assert all(verdict[i] for i, _ in good)
    assert not any(verdict[i] for i, _ in bad)


def test_many_different_words_do_not_hide_text_unlike_the_trusted_one(spark):
    import random

    rng = random.Random(3)
    unlike = [f"zz{i}" for i in range(60)]
    bad = spark.createDataFrame([(10_000 + i, " ".join(rng.sample(unlike, 60))) for i in range(12)], "doc_id long, text string")
    good = spark.range(1000).selectExpr("id AS doc_id", "concat_ws(' ', transform(sequence(1, 2000), i -> hex(xxhash64(id, i)))) AS text")
    rated = quality_rules(good.unionAll(bad), labels(spark, range(1000)))
    assert {(r.unlike, r.kept) for r in rated.selectExpr("doc_id >= 10000 AS unlike", "kept").distinct().collect()} == {(True, False), (False, True)}


def test_every_word_and_pair_is_weighed(spark):
    texts = [(1, "a b c d e f"), (2, "a b x y"), (3, "z")]
    weighed = quality.gram_weights(documents(spark, texts), labels(spark, [1]).select("doc_id"))
    assert weighed.count() == len("abcdefxyz") + len({"ab", "bc", "cd", "de", "ef", "bx", "xy"})


def test_every_document_labelled_as_good_is_trusted(spark):
    many = spark.range(30_000).selectExpr("id AS doc_id", "CAST(id % 10 != 0 AS int) AS quality")
    assert quality.trusted_documents(many.unionAll(many)).count() == 27_000


@pytest.mark.parametrize("good", [[], [5000]])
def test_without_trusted_documents_the_base_rules_decide(spark, good):
    rated = quality_rules(documents(spark), labels(spark, good)).collect()
    assert all(r.kept != r.base_failed for r in rated)


def test_empty_table(spark):
    assert quality_rules(documents(spark, []), labels(spark, [1])).count() == 0
