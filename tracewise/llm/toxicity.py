"""Toxic spans and document scores from a linear-chain conditional random field.

Labels exist for documents only, so the words of the training texts are labelled
first: in a toxic document, a word is toxic if it stands much more often in toxic
than in clean documents.  The chain learns from these words' spelling and order.
For a new text, forward-backward gives every word's probability of being toxic;
their sum, held against the text's length, gives the document's score.
"""

from __future__ import annotations

import pickle
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracewise.llm.labelled import fit_logistic, labelled_sample, probability
from tracewise.llm.tables import column, text_bytes, words_of

#: Most documents of each class that a model is fitted on.
MAX_DOCUMENTS_PER_CLASS = 1_500
#: Words scored in one chain.
CHAIN_WORDS = 200_000
#: Words whose score a worker remembers.
REMEMBERED_WORDS = 500_000

_SPANS = re.compile("[0-9a-z\u0080-\U0010ffff]+")


def features(word: bytes) -> tuple[bytes, ...]:
    """What the chain sees of a word: itself, two beginnings and its ending."""
    return b"w" + word, b"4" + word[:4], b"7" + word[:7], b"e" + word[-3:]


def _running_products(steps: np.ndarray) -> tuple[np.ndarray, float]:
    """Row vectors (1, 1) S1, (1, 1) S1 S2, ... scaled to sum one, and the log of all scales.

    ``steps`` has shape (n, 2, 2).  The sequence is cut into about sqrt(n) pieces
    that advance together: once to find each piece's whole product, and again
    from the vector that reaches it.
    """
    n = len(steps)
    length = int(np.ceil(np.sqrt(n)))
    pieces = -(-n // length)
    padded = np.concatenate([steps, np.broadcast_to(np.eye(2), (length * pieces - n, 2, 2))])
    s = np.ascontiguousarray(padded.reshape(pieces, length, 2, 2).transpose(1, 2, 3, 0))
    whole = np.repeat(np.eye(2)[:, :, None], pieces, axis=2)
    for step in s:
        whole = whole[:, 0, None] * step[0] + whole[:, 1, None] * step[1]
        whole /= whole.sum((0, 1))
    start = np.empty((2, pieces))
    now = np.array([0.5, 0.5])
    for i in range(pieces):
        start[:, i] = now
        now = now @ whole[:, :, i]
        now = now / now.sum()
    out, scales = np.empty((length, 2, pieces)), np.empty((length, pieces))
    for i, step in enumerate(s):
        start = start[0] * step[0] + start[1] * step[1]
        scales[i] = start.sum(0)
        start = start / scales[i]
        out[i] = start
    return out.transpose(2, 0, 1).reshape(-1, 2)[:n], float(np.log(scales).sum())


@dataclass
class Chain:
    """Weights of a two-tag chain; tag 1 is toxic."""

    weights: dict[bytes, float]
    moves: np.ndarray
    first: np.ndarray
    document: np.ndarray

    def word_score(self, word: bytes) -> float:
        return sum(self.weights.get(f, 0.0) for f in features(word))


def _steps(scores: np.ndarray, opens: np.ndarray, moves: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Potentials of tag pairs for every word; where a text opens, the tag before does not matter."""
    steps = np.where(opens[:, None, None], np.exp(first)[None, None, :], np.exp(moves)[None])
    return steps * np.stack([np.ones_like(scores), np.exp(np.clip(scores, -30, 30))], axis=1)[:, None, :]


def marginals(scores: np.ndarray, opens: np.ndarray, moves: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Probability of tag 1 for every word, the forward vectors and the backward vectors."""
    steps = _steps(scores, opens, moves, first)
    ahead, _ = _running_products(steps)
    back = np.full((len(steps), 2), 0.5)
    if len(steps) > 1:
        back[:-1] = _running_products(steps[:0:-1].transpose(0, 2, 1))[0][::-1]
    both = ahead * back
    return both[:, 1] / both.sum(1), ahead, back


def _chain_gradient(scores: np.ndarray, tags: np.ndarray, opens: np.ndarray, moves: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Seen less expected: toxic tags of every word; and the four moves between tags and the two first tags."""
    p, ahead, back = marginals(scores, opens, moves, first)
    inside = np.flatnonzero(~opens)
    pairs = ahead[inside - 1][:, :, None] * _steps(scores, opens, moves, first)[inside] * back[inside][:, None, :]
    pairs /= pairs.sum((1, 2))[:, None, None]
    moved = np.bincount(2 * tags[inside - 1] + tags[inside], minlength=4) - pairs.sum(0).ravel()
    opening = (tags - p)[opens].sum()
    return tags - p, np.append(moved, [-opening, opening])


def toxic_words(texts: list[np.ndarray], toxic: np.ndarray, n_words: int, least_documents: int = 3, least_odds: float = 2.0) -> np.ndarray:
    """For each word number, 1 if it stands in ``least_documents`` toxic texts and its log odds of
    doing so are ``least_odds`` higher than for clean ones, else 0."""
    seen = np.zeros((2, n_words))
    for words, label in zip(texts, toxic):
        seen[label, np.unique(words)] += 1
    share = np.log((seen + 0.5) / (np.bincount(toxic, minlength=2)[:, None] + 1))
    return ((seen[1] >= least_documents) & (share[1] - share[0] >= least_odds)).astype(int)


def fit_chain(texts: list[bytes], toxic: np.ndarray, prior: float, rounds: int = 40, decay: float = 1e-3) -> Chain | None:
    """Fit a chain and its document score; None if a class or every toxic word is missing.

    One text in three is kept from the chain and used for the document score.
    ``prior`` is the share of toxic documents among all labelled ones.
    """
    held = np.arange(len(texts)) % 3 == 0
    vocabulary: dict[bytes, int] = {}
    coded = [np.array([vocabulary.setdefault(w, len(vocabulary)) for w in words_of(t)], np.int32)
             for t, h in zip(texts, held) if not h]
    bad = toxic_words(coded, toxic[~held], len(vocabulary))
    if not bad.any() or not 0 < toxic[held].sum() < held.sum():
        return None
    names: dict[bytes, int] = {}
    at = np.concatenate(coded)
    tags = np.concatenate([label * bad[c] for c, label in zip(coded, toxic[~held])])
    opens = np.zeros(len(at), bool)
    opens[np.cumsum([0] + [len(c) for c in coded if len(c)])[:-1]] = True
    table = np.array([[names.setdefault(f, len(names)) for f in features(w)] for w in vocabulary])
    # Adam on the mean log-likelihood; the last six weights are the moves between tags and the first tag.
    weights, speed, spread = np.zeros(len(names) + 6), np.zeros(len(names) + 6), np.zeros(len(names) + 6)
    weights[-6:] = [0, -3, -1, 0, 0, -3]
    texts_open = np.flatnonzero(opens)
    cuts = np.unique(texts_open[np.searchsorted(texts_open, np.arange(0, len(at), CHAIN_WORDS), "right") - 1]).tolist() + [len(at)]
    for turn in range(1, rounds + 1):
        scores = weights[table].sum(1)
        pull, moved = np.zeros(len(vocabulary)), np.zeros(6)
        for a, b in zip(cuts, cuts[1:]):
            more, steps = _chain_gradient(scores[at[a:b]], tags[a:b], opens[a:b], weights[-6:-2].reshape(2, 2), weights[-2:])
            pull += np.bincount(at[a:b], more, len(vocabulary))
            moved += steps
        gradient = np.bincount(table.ravel(), np.repeat(pull, table.shape[1]), len(weights))
        gradient[-6:] = moved
        gradient = gradient / max(1, tags.sum()) - decay * weights
        speed, spread = 0.9 * speed + 0.1 * gradient, 0.99 * spread + 0.01 * gradient ** 2
        weights = weights + 0.3 * (speed / (1 - 0.9 ** turn)) / (np.sqrt(spread / (1 - 0.99 ** turn)) + 1e-6)
    chain = Chain({n: float(weights[i]) for n, i in names.items() if abs(weights[i]) > 1e-3},
                  weights[-6:-2].reshape(2, 2), weights[-2:], np.zeros(3))
    shown = [words_of(t) for t, h in zip(texts, held) if h]
    x, y = document_features(chain, shown, {})[0], toxic[held]
    chain.document = fit_logistic(x, y, prior)
    return chain


def document_features(chain: Chain, texts: list[list[bytes]], known: dict[bytes, float]) -> tuple[np.ndarray, list[np.ndarray]]:
    """A row (1, log of expected toxic words, log of words) and the words' probabilities for every text."""
    scores = []
    for words in texts:
        for w in words:
            if w not in known:
                known[w] = chain.word_score(w)
        scores.append(np.array([known[w] for w in words]))
    lengths = np.array([len(s) for s in scores], int)
    opens = np.zeros(lengths.sum(), bool)
    opens[(np.cumsum(lengths) - lengths)[lengths > 0]] = True
    p = marginals(np.concatenate(scores), opens, chain.moves, chain.first)[0] if lengths.sum() else np.zeros(0)
    parts = np.split(p, np.cumsum(lengths)[:-1])
    expected = np.array([part.sum() for part in parts])
    return np.stack([np.ones(len(texts)), np.log(expected + 0.05), np.log(lengths + 50.0)], axis=1), parts


def train_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", max_documents_per_class: int = MAX_DOCUMENTS_PER_CLASS) -> bytes:
    """Fit the chain in one task on a bounded sample of the labelled documents; returns the stored model."""
    sample, prior = labelled_sample(docs, labels, id_col, text_col, label_col, max_documents_per_class)

    def fit(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(parts), ignore_index=True).sort_values("turn").drop_duplicates("text")
        chain = fit_chain([bytes(t) for t in rows["text"]], rows["label"].to_numpy(int), prior) if len(rows) else None
        yield pd.DataFrame({"model": [pickle.dumps(chain)]})

    rows = sample.repartition(1).mapInPandas(fit, "model binary").collect()
    return pickle.dumps((pickle.loads(bytes(rows[0]["model"])) if rows else None, prior))


def toxicity_scores(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``score`` (0 to 1) and ``spans`` of toxic words.

    A span is ``start`` and ``end`` in code points, end exclusive, of a word whose
    probability of being toxic is over one half.  Null and empty texts have no
    words and score low; with a model fitted without toxic examples every score is
    the share of toxic labels.  Repeated rows give repeated rows.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chain, prior = pickle.loads(sent.value)
        known: dict[bytes, float] = {}
        for batch in batches:
            for part in _parts(batch):
                texts = part.column(1).to_pylist()
                if chain is None:
                    scores, spans = np.full(len(texts), prior), [[] for _ in texts]
                else:
                    x, found = document_features(chain, [words_of(t) for t in texts], known)
                    scores = probability(x, chain.document)
                    spans = [_offsets(t, np.flatnonzero(p > 0.5)) for t, p in zip(texts, found)]
                if len(known) > REMEMBERED_WORDS:
                    known.clear()
                kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(scores), pa.array(spans, kind)], names=["doc_id", "score", "spans"])

    texts = docs.select(column(id_col).alias("doc_id"), text_bytes(text_col).alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(score, f"doc_id {id_type}, score double, spans array<struct<start: int, end: int>>")


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about CHAIN_WORDS words, at six bytes a word."""
    start = size = 0
    for i, text in enumerate(batch.column(1)):
        size += len(text.as_buffer())
        if size >= 6 * CHAIN_WORDS or i == batch.num_rows - 1:
            yield batch.slice(start, i + 1 - start)
            start, size = i + 1, 0


def _offsets(text: bytes, words: np.ndarray) -> list[dict[str, int]]:
    """Code-point spans of the words with the given numbers."""
    if not len(words):
        return []
    lowered = text.lower().decode("utf-8", "replace")
    wanted = set(words.tolist())
    return [{"start": m.start(), "end": m.end()} for i, m in enumerate(_SPANS.finditer(lowered)) if i in wanted]
