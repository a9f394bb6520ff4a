"""Text quality by a linear support vector machine over naive Bayes features.

A document is the set of its n-grams: of words, and of word shapes (case, digits,
punctuation, repetition), which tell prose from menus, shouting and filler in any
language.  Each n-gram present is scaled by the log ratio of its counts in both
classes, and a hinge-loss model is fitted on these values by dual coordinate descent.
"""

from __future__ import annotations

import pickle
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracewise.llm.labelled import fit_logistic, labelled_sample, probability
from tracewise.llm.tables import column, text_bytes

#: Most documents of each class that a model is fitted on.
MAX_DOCUMENTS_PER_CLASS = 2_000
#: Hashed n-grams.
CELLS = 1 << 18
#: Words whose codes a worker remembers.
REMEMBERED_WORDS = 500_000

_RUNS = re.compile(rb"([a-z\x80-\xff])[a-z\x80-\xff]*|([A-Z])[A-Z]*|([0-9])[0-9]*|([^a-zA-Z0-9\x80-\xff])\4*")


def shape(word: bytes) -> bytes:
    """Word with every run of lower-case or non-ASCII letters, capitals and digits as one sign, like ``Xx.``."""
    return _RUNS.sub(lambda m: b"x" if m[1] else b"X" if m[2] else b"9" if m[3] else m[4], word)


def word_code(word: bytes) -> int:
    """Hashes of the lower-cased word (low half) and of its shape (high half)."""
    return xxhash.xxh32_intdigest(word.lower()) | (xxhash.xxh32_intdigest(shape(word)) >> 1) << 32


def ngrams(text: bytes, known: dict[bytes, int]) -> np.ndarray:
    """Cells of the n-grams in a text, each once: words and their pairs, and up to three shapes in a row."""
    words = text.split()
    for w in words:
        if w not in known:
            known[w] = word_code(w)
    codes = np.array([known[w] for w in words], np.uint64)
    if len(known) > REMEMBERED_WORDS:
        known.clear()
    names = codes & np.uint64(0xFFFFFFFF)
    shapes = codes >> np.uint64(32)
    shapes[1:] += (names[1:] == names[:-1]).astype(np.uint64) << np.uint64(33)
    factor = np.uint64(0x9E3779B97F4A7C15)
    found = []
    for kind, values, longest in ((1, names, 2), (2, shapes, 3)):
        run = np.full(len(values), kind, np.uint64)
        for length in range(longest):
            run = (run[:len(values) - length] ^ values[length:]) * factor
            run ^= run >> np.uint64(31)
            found.append(run)
    return np.unique(np.concatenate(found) % np.uint64(CELLS)).astype(np.int32)


@dataclass
class QualityModel:
    """Weight of every n-gram present, and the line from margin to log odds."""

    weights: np.ndarray
    line: np.ndarray

    def score(self, texts: Iterable[bytes], known: dict[bytes, int]) -> np.ndarray:
        margins = np.array([self.weights[ngrams(t, known)].sum() + self.weights[-1] for t in texts])
        return probability(np.stack([np.ones(len(margins)), margins], axis=1), self.line)


def dual_coordinate_descent(rows: list[np.ndarray], values: np.ndarray, signs: np.ndarray, cost: float, rounds: int) -> np.ndarray:
    """Weights of an L2-regularised hinge-loss model; row i has ``values[rows[i]]`` at ``rows[i]`` and a last one for the offset."""
    weights, alpha = np.zeros(len(values)), np.zeros(len(rows))
    norms = np.array([(values[r] ** 2).sum() + 1 for r in rows])
    order = np.random.default_rng(0)
    for _ in range(rounds):
        for i in order.permutation(len(rows)):
            at = rows[i]
            slope = signs[i] * (weights[at] @ values[at] + weights[-1]) - 1
            new = min(max(alpha[i] - slope / norms[i], 0.0), cost)
            if new != alpha[i]:
                change = (new - alpha[i]) * signs[i]
                weights[at] += change * values[at]
                weights[-1] += change
                alpha[i] = new
    return weights


def fit_quality(texts: list[bytes], good: np.ndarray, prior: float, cost: float = 1.0, rounds: int = 15) -> QualityModel | None:
    """Fit the model; None if a class is missing.  One text in four calibrates the scores."""
    known: dict[bytes, int] = {}
    rows = [ngrams(t, known) for t in texts]
    held = np.arange(len(texts)) % 4 == 0
    if min(good[held].sum(), (1 - good[held]).sum(), good[~held].sum(), (1 - good[~held]).sum()) == 0:
        return None
    train = [r for r, h in zip(rows, held) if not h]
    counts = [np.ones(CELLS + 1), np.ones(CELLS + 1)]
    for row, label in zip(train, good[~held]):
        counts[label][row] += 1
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    ratio[-1] = 0
    ratio /= np.sqrt(np.mean([(ratio[r] ** 2).sum() for r in train]))
    weights = dual_coordinate_descent(train, ratio, 2 * good[~held] - 1, cost, rounds)
    model = QualityModel(np.append(weights[:-1] * ratio[:-1], weights[-1]).astype(np.float32), np.zeros(2))
    margins = np.array([model.weights[r].sum() + model.weights[-1] for r, h in zip(rows, held) if h])
    model.line = fit_logistic(np.stack([np.ones(len(margins)), margins], axis=1), good[held], prior)
    return model


def train_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", max_documents_per_class: int = MAX_DOCUMENTS_PER_CLASS) -> bytes:
    """Fit the model in one task on a bounded sample of the labelled documents; returns the stored model."""
    sample, prior = labelled_sample(docs, labels, id_col, text_col, label_col, max_documents_per_class)

    def fit(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(parts), ignore_index=True).sort_values("turn").drop_duplicates("text")
        model = fit_quality([bytes(t) for t in rows["text"]], rows["label"].to_numpy(int), prior) if len(rows) else None
        yield pd.DataFrame({"model": [pickle.dumps(model)]})

    rows = sample.repartition(1).mapInPandas(fit, "model binary").collect()
    return pickle.dumps((pickle.loads(bytes(rows[0]["model"])) if rows else None, prior))


def quality_scores(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id`` and ``score`` (0 to 1, higher for good texts).

    Null and empty texts have no n-grams and get the score of the offset alone; a
    model fitted without examples of both classes gives every document the share
    of good labels.  Repeated rows give repeated rows.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted, prior = pickle.loads(sent.value)
        known: dict[bytes, int] = {}
        for batch in batches:
            scores = fitted.score((t.as_py() for t in batch.column(1)), known) if fitted else np.full(batch.num_rows, prior)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    texts = docs.select(column(id_col).alias("doc_id"), text_bytes(text_col).alias("text"))
    return texts.mapInArrow(score, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, score double")
