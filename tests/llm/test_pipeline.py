"""Every stage of the corpus pipeline on made-up documents with odd rows and clashing columns."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from corpus_rows import sentence, words

BOILERPLATE = "This made-up footer stands under a good many of the documents here."


def test_stages_keep_what_is_good_and_its_columns(spark, tmp_path):
    rng = random.Random(8)
    texts = {i: sentence(rng, 90, 120) for i in range(60)}
    copy = texts[3] + " with an end of its own"
    rows = [(i, f"{t}\n{BOILERPLATE}" if i % 3 == 0 else t) for i, t in texts.items()]
    junk = [(200 + i, " ".join(f"zz{rng.randrange(50)}" for _ in range(120))) for i in range(10)]
    rows += [(100, f"{copy}\n{BOILERPLATE}"), (101, texts[4]), (102, None), (103, ""), (104, "too short"), *junk]
    schema = "doc_id long, text string, source string, n_chars long, score string, n_lines string, kept int, text_hash string"
    spark.createDataFrame([(i, t, "ab"[i % 2], len(t or ""), f"s{i}", f"l{i}", i, "x") for i, t in rows], schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(0, 60, 2)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs, left = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, str(tmp_path)).checkpoint()
        assert kept.columns == docs.columns and kept.dtypes == docs.dtypes, name
        assert kept.where(F.concat(F.lit("s"), "doc_id") != F.col("score")).count() == kept.where(F.concat(F.lit("l"), "doc_id") != F.col("n_lines")).count() == 0
        docs, left[name] = kept, {r.doc_id: r for r in kept.collect()}
    assert set(left["quality rules"]) == {*texts, 100, 101}
    assert sum(BOILERPLATE in r.text for r in left["line dedup"].values()) == 1
    assert all(r.n_chars == len(r.text) for r in left["line dedup"].values())
    assert set(left["near duplicates"]) == set(texts)
    assert set(left["mixture"]) <= set(texts) and len({r.source for r in left["mixture"].values()}) == 2
    packed = corpus_pipeline.pack(spark, docs, str(tmp_path)).collect()
    assert sorted((r.doc_id, r.text) for r in packed) == sorted((r.doc_id, r.text) for r in docs.collect())
    assert all(r.n_tokens == len(words(r.text)) <= r.padded_length for r in packed)
    assert len({(r.batch_id, r.slot) for r in packed}) == len(packed)
