"""Predict a text's language by sparse multinomial logistic regression on character n-grams.

One to three characters in a row are hashed to a fixed number of features, weighted
by term frequency and inverse document frequency. Follow-the-regularised-leader with
elastic-net penalties leaves most weights at zero; a temperature fitted on rows that
the weights never saw makes the scores fit the share of right answers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from travel_analytics.llm.held_out import sample_per_class

FEATURES_LOG2 = 14
FEATURES = 1 << FEATURES_LOG2
#: The weights are fitted on about so many documents of each language.
FIT_ROWS, EPOCHS = 800, 2
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.002, 0.0005
UNKNOWN = "und"
MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)
CHARACTERS_AT_ONCE = 1 << 18


def n_gram_counts(text: str) -> np.ndarray:
    """How often each hashed n-gram of the lower-cased text occurs."""
    code = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    out = np.zeros(FEATURES, np.int64)
    for a in range(0, len(code), CHARACTERS_AT_ONCE):
        here = code[a : a + CHARACTERS_AT_ONCE + 2]
        mixed = np.zeros(len(here), np.uint32)
        for n in range(min(3, len(here))):
            mixed = (mixed[: len(here) - n] + here[n:] + np.uint32(n + 1)) * MULTIPLIERS[n]
            mixed = mixed ^ (mixed >> np.uint32(15))
            own = mixed[:CHARACTERS_AT_ONCE]
            out += np.bincount((own * np.uint32(0x27D4EB2F)) >> np.uint32(32 - FEATURES_LOG2), minlength=FEATURES)
    return out


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, counts: np.ndarray) -> np.ndarray:
        x = counts * self.idf
        return x @ self.weights / max(np.sqrt(x @ x), 1e-12)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` and 0 for a text without letters."""
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        p = softmax(self.logits(n_gram_counts(text)) / self.temperature)
        return self.languages[int(p.argmax())], float(p.max())


def softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(-1, keepdims=True))
    return x / x.sum(-1, keepdims=True)


def document_frequencies(docs: DataFrame) -> np.ndarray:
    """In how many texts each feature occurs, over all rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(FEATURES, np.int64)
        for batch in batches:
            for text in batch.column(0):
                seen += n_gram_counts(text.as_py() or "") > 0
        there = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(there), pa.array(seen[there])], names=["feature", "n"])

    out = np.zeros(FEATURES, np.int64)
    for r in docs.select("text").mapInArrow(run, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n")).collect():
        out[r.feature] = r.n
    return out


def fit(rows: list[tuple[np.ndarray, np.ndarray]], target: np.ndarray, classes: int) -> np.ndarray:
    """Weights (features x classes) by follow-the-regularised-leader; ``rows`` hold features and unit-length values."""
    z, n = np.zeros((2, FEATURES, classes))

    def weights(i: np.ndarray | slice) -> np.ndarray:
        return np.where(np.abs(z[i]) > L1, (np.sign(z[i]) * L1 - z[i]) / ((BETA + np.sqrt(n[i])) / ALPHA + L2), 0)

    draw = np.random.default_rng(11)
    for _ in range(EPOCHS):
        for k in draw.permutation(len(rows)):
            i, x = rows[k]
            w = weights(i)
            error = softmax(x @ w)
            error[target[k]] -= 1
            g = x[:, None] * error
            z[i] += g - (np.sqrt(n[i] + g * g) - np.sqrt(n[i])) / ALPHA * w
            n[i] += g * g
    return weights(slice(None))


def temperature(logits: np.ndarray, target: np.ndarray) -> float:
    """The temperature with the least log loss on rows that the weights were not fitted on."""
    tries = np.geomspace(0.02, 20, 121)
    loss = [-np.log(np.maximum(softmax(logits / t)[np.arange(len(target)), target], 1e-300)).mean() for t in tries]
    return float(tries[int(np.argmin(loss))])


def train(docs: DataFrame, rows: int = FIT_ROWS) -> LanguageModel:
    """Learn from ``docs`` (doc_id, text, lang); rows without text or lang are ignored.

    Frequencies come from all rows, weights from about ``rows`` rows of each language.
    """
    known = docs.select("doc_id", "text", "lang").where("text is not null and lang is not null and doc_id is not null")
    some, counts = sample_per_class(known, "lang", rows)
    languages = sorted(counts)
    idf = np.log((1 + sum(counts.values())) / (1 + document_frequencies(known))) + 1

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [n_gram_counts(t.as_py()) for t in batch.column("text")]
            there = [np.flatnonzero(c) for c in found]
            columns = [batch.column("doc_id"), batch.column("lang"), pa.array([i.astype(np.int32).tobytes() for i in there], pa.binary()), pa.array([c[i].astype(np.int32).tobytes() for c, i in zip(found, there, strict=True)], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "lang", "features", "counts"])

    kind = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang string, features binary, counts binary"
    sampled = sorted(some.mapInArrow(features, kind).collect(), key=lambda r: r.doc_id)
    if not sampled:
        return LanguageModel([], idf, np.zeros((FEATURES, 0)))
    data = []
    for r in sampled:
        i = np.frombuffer(r.features, np.int32)
        x = np.frombuffer(r.counts, np.int32) * idf[i]
        data.append((i, x / max(np.sqrt(x @ x), 1e-12)))
    target = np.array([languages.index(r.lang) for r in sampled])
    apart = np.arange(len(data)) % 5 == 4
    weights = fit([d for d, a in zip(data, apart, strict=True) if not a], target[~apart], len(languages))
    model = LanguageModel(languages, idf, weights)
    if apart.any():
        model.temperature = temperature(np.array([d[1] @ weights[d[0]] for d, a in zip(data, apart, strict=True) if a]), target[apart])
    return model


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, lang_pred, score. Other columns are left out.

    Whole texts count. Null texts and texts without letters get ``und`` and score 0.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())], names=["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")
