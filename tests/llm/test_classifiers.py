"""Language and toxicity models: accuracy on rows held out from learning, and odd rows."""

import random

import pytest

from corpus_rows import documents, odd_texts
from helpers import data_dir
from reelrank.llm import queries
from reelrank.llm.language import fit_language_model, identify_languages
from reelrank.llm.toxicity import fit_toxicity, labelled_texts, score_toxicity


def area_under_curve(pairs):
    """Share of (toxic, ordinary) pairs that the score orders rightly; ties count half."""
    good, bad = [s for s, y in pairs if not y], [s for s, y in pairs if y]
    return sum((b > g) + (b == g) / 2 for b in bad for g in good) / (len(good) * len(bad))


def test_language_of_held_out_documents(spark):
    folder = data_dir("sf0.01")
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = queries.document_languages(spark, folder).collect()
    assert len(rows) == len(truth)
    held = [r for r in rows if r.held_out and truth[r.doc_id] and r.lang_pred != "und"]
    assert sum(r.lang_pred == truth[r.doc_id] for r in held) >= 0.95 * len(held)
    assert all(0 <= r.score <= 1 for r in rows)


def test_held_out_texts_are_not_learned_from(spark, monkeypatch):
    fit, learned = queries.language.fit_language_model, []
    monkeypatch.setattr(queries.language, "fit_language_model", lambda texts, labelled: learned.append(texts.count()) or fit(texts, labelled))
    rows = queries.document_languages(spark, data_dir("sf0.01")).collect()
    assert learned == [sum(not r.held_out for r in rows)]


def test_toxicity_of_held_out_documents(spark):
    folder = data_dir("sf0.1")
    truth = {r.doc_id: r.toxic for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = queries.document_toxicity(spark, folder).collect()
    held = [(r.score, truth[r.doc_id]) for r in rows if r.held_out and truth.get(r.doc_id) is not None]
    assert area_under_curve(held) >= 0.9
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)


def test_every_labelled_document_is_learned_from(spark):
    docs = spark.range(30_000).selectExpr("id AS doc_id", "CAST(id AS string) AS text")
    labels = docs.selectExpr("doc_id", "CAST(doc_id % 10 = 0 AS int) AS toxic")
    assert labelled_texts(docs, labels).count() == 30_000


def test_language_of_odd_documents(spark):
    rng = random.Random(1)
    letters = {"aa": "abcde", "bb": "vwxyz"}
    known = [(f"{lang}", "".join(rng.choice(a + " ") for _ in range(80))) for lang, a in letters.items() for _ in range(60)]
    labelled = spark.createDataFrame([(i, t, lang) for i, (lang, t) in enumerate(known)] + [(900, None, "aa"), (901, "abc", None)], "doc_id long, text string, lang string")
    model = fit_language_model(labelled.select("text"), labelled)
    assert (model.weights == 0).any()
    found = {r.doc_id: r for r in identify_languages(documents(spark, [(1, None), (2, ""), (3, "12 %"), (4, "abba cede " * 9), (5, "wyvx zz " * 9)]), model).collect()}
    assert [found[i].lang_pred for i in range(1, 6)] == ["und", "und", "und", "aa", "bb"]
    assert identify_languages(documents(spark), model).count() == len(odd_texts())
    assert identify_languages(documents(spark, []), model).count() == 0


@pytest.mark.parametrize("learned", [True, False])
def test_toxicity_of_odd_documents(spark, learned):
    rng = random.Random(2)
    # made-up words stand for toxic expressions
    plain = lambda: [rng.choice("bcdfg") + rng.choice("aeiou") + rng.choice("lmn") for _ in range(40)]
    rows = [(i, " ".join(plain() + (["grumf", "blarg"] * 3 if i % 4 == 0 else [])), int(i % 4 == 0)) for i in range(400 if learned else 0)]
    models = fit_toxicity(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    scored = score_toxicity(documents(spark), models).collect()
    assert len(scored) == len(odd_texts()) and all(0 <= r.score <= 1 for r in scored)
    if learned:
        new = score_toxicity(documents(spark, [(1, " ".join(plain() + ["grumf", "blarg"] * 3)), (2, " ".join(plain()))]), models)
        assert {r.doc_id: r.predicted for r in new.collect()} == {1: 1, 2: 0}
    assert score_toxicity(documents(spark, []), models).count() == 0


def test_toxic_phrase_of_ordinary_words(spark):
    rng = random.Random(4)
    # made-up words; only their order makes the phrase stand for a toxic one
    word = lambda: "".join(rng.choice("bcdfglmnprst") + rng.choice("aeiou") for _ in range(3))

    def text(toxic):
        around = [word() for _ in range(600)]
        phrase = ["go", "home"] if toxic else ["home", "go"]
        return " ".join([*around[:50], *phrase, *around[50:]])

    rows = [(i, text(i % 20 == 0), int(i % 20 == 0)) for i in range(800)]
    models = fit_toxicity(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    new = score_toxicity(documents(spark, [(i, text(i % 2)) for i in range(20)]), models)
    assert all(r.predicted == r.doc_id % 2 for r in new.collect())
