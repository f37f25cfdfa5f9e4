"""Language identification: sparse logistic regression on TF-IDF character n-grams.

Texts become counts of hashed one- to three-letter sequences.  Document
frequencies come from the whole corpus.  The weights are learned with
follow-the-regularised-leader updates under an elastic-net penalty on a
bounded sample of labelled rows, and a held-back part of that sample sets the
temperature that makes the probabilities honest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.sampling import labelled_sample

CELLS = 1 << 14
SAMPLE_PER_LANGUAGE = 500
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """The lower-case code of every letter; a space for all other characters."""
    table = np.full(0x110000, 32, np.uint32)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            table[code] = ord(char.lower()[0])
    return table


def ngram_counts(text: str | None) -> np.ndarray | None:
    """Counts of the text's hashed one- to three-letter sequences; None without a letter."""
    codes = _letters()[np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), np.uint32)]
    codes = np.concatenate(([32], codes, [32])).astype(np.uint32)
    codes = codes[np.concatenate(([True], (codes[1:] != 32) | (codes[:-1] != 32)))]
    if len(codes) < 3:
        return None
    one = codes * np.uint32(0x9E3779B1)
    two = (one[:-1] ^ (codes[1:] * np.uint32(0x85EBCA77))) * np.uint32(0xC2B2AE3D)
    three = (two[:-1] ^ (codes[2:] * np.uint32(0x27D4EB2F))) * np.uint32(0x165667B1)
    shift = np.uint32(32 - CELLS.bit_length() + 1)
    return np.bincount(np.concatenate((one[1:-1] >> shift, two >> shift, three >> shift)), minlength=CELLS)


def document_frequencies(texts: DataFrame) -> tuple[np.ndarray, int]:
    """In how many texts each n-gram cell occurs, and how many texts have letters at all."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(CELLS + 1, np.int64)
        for batch in batches:
            for text in batch.column(0):
                counts = ngram_counts(text.as_py())
                if counts is not None:
                    seen[:-1] += counts > 0
                    seen[-1] += 1
        cells = np.flatnonzero(seen)
        yield pa.record_batch({"cell": cells.astype(np.int32), "n": seen[cells]})

    rows = texts.mapInArrow(count, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect()  # CELLS + 1 rows at most
    found = np.zeros(CELLS + 1, np.int64)
    for r in rows:
        found[r.cell] = r.n
    return found[:-1], int(found[-1])


@dataclass
class LanguageModel:
    """Weights (cell, language), inverse document frequencies and temperature."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def features(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Occupied cells and their TF-IDF values at unit length."""
        cells = np.flatnonzero(counts)
        values = np.log1p(counts[cells]) * self.idf[cells]
        return cells, values / max(np.linalg.norm(values), 1e-12)

    def logits(self, cells: np.ndarray, values: np.ndarray) -> np.ndarray:
        return values @ self.weights[cells]

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its calibrated probability; ('und', 0.0) without a letter."""
        counts = ngram_counts(text)
        if counts is None or not self.languages:
            return UNKNOWN, 0.0
        p = softmax(self.logits(*self.features(counts)) / self.temperature)
        best = int(p.argmax())
        return self.languages[best], float(p[best])


def softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def follow_the_leader(model: LanguageModel, rows: list[tuple], epochs: int = 3, alpha: float = 1.0, beta: float = 1.0, l1: float = 0.02, l2: float = 0.02) -> None:
    """Fit the weights with per-coordinate FTRL-proximal updates; small coordinates stay exactly zero."""
    z, n = np.zeros_like(model.weights), np.zeros_like(model.weights)

    def solve(cells: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z[cells]) * np.maximum(np.abs(z[cells]) - l1, 0)
        return -shrunk / ((beta + np.sqrt(n[cells])) / alpha + l2)

    for _ in range(epochs):
        for label, cells, values in rows:
            w = solve(cells)
            error = softmax(values @ w)
            error[label] -= 1
            g = values[:, None] * error
            sigma = (np.sqrt(n[cells] + g * g) - np.sqrt(n[cells])) / alpha
            z[cells] += g - sigma * w
            n[cells] += g * g
    model.weights[:] = solve(np.arange(len(z)))


def calibrate(model: LanguageModel, rows: list[tuple]) -> None:
    """Choose the temperature with the least log loss on rows that the weights have not seen."""
    if rows:
        logits, labels = np.array([model.logits(c, v) for _, c, v in rows]), np.array([y for y, _, _ in rows])
        grid = np.geomspace(0.05, 5, 60)
        loss = [-np.log(softmax(logits / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in grid]
        model.temperature = float(grid[int(np.argmin(loss))])


def fit_language_model(texts: DataFrame, labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn from (doc_id, text, lang) rows; ``texts`` (text) gives the document frequencies.

    ``per_language`` bounds the labelled rows used for each language.  Every
    fifth of them sets the temperature only.
    """
    sample = labelled_sample(labelled.where("lang IS NOT NULL").select("doc_id", "text", "lang"), "lang", "doc_id", per_language)
    seen, total = document_frequencies(texts)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                counts = ngram_counts(text.as_py())
                if counts is not None:
                    cells = np.flatnonzero(counts)
                    yield pa.record_batch({"lang": [lang], "cells": [cells.astype(np.int32)], "counts": [counts[cells].astype(np.int32)]})

    found = sample.select("lang", "text").mapInArrow(count, "lang string, cells array<int>, counts array<int>").toPandas()
    languages = sorted(found["lang"].unique())
    model = LanguageModel(languages, np.log((1 + total) / (1 + seen)) + 1, np.zeros((CELLS, len(languages))))
    rows = []
    for lang, cells, counts in found.itertuples(index=False):
        dense = np.zeros(CELLS, np.int64)
        dense[cells] = counts
        rows.append((languages.index(lang), *model.features(dense)))
    order = np.random.default_rng(0).permutation(len(rows))
    follow_the_leader(model, [rows[i] for i in order if i % 5])
    calibrate(model, [rows[i] for i in order if not i % 5])
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict every row's language from its whole text: (doc_id, lang_pred, score).

    A null text or one without a letter gives ('und', 0).  Equal texts get
    equal results.  A model without languages gives 'und' throughout; an empty
    table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # CELLS rows of one weight for each language

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(text.as_py()) for text in batch.column(1)]
            langs, scores = zip(*found) if found else ((), ())
            yield pa.record_batch([batch.column(0), pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double")
