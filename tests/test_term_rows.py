"""Terms of texts stay in their rows: right weights, and no shuffle however many texts there are."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from hashlib import md5

import numpy as np
import pytest

from tracewise.operators import drift as D
from tracewise.operators import term_rows

# Made-up answers over four days, the first two being the baseline.
TEXTS = ["red fox runs", "Red fox, red fox!", None, "a b", "écran über_1 red", "fox runs red fox runs", "new words here", "new words red"]


def _texts(spark):
    rows = [(i, dt.date(2025, 1, 1 + i // 2), text) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "trace_id long, date date, response string")


def _bucket(term: str) -> int:
    return int(md5(f"term:{term}".encode()).hexdigest()[:15], 16) % (1 << 18)


def _expected() -> dict[tuple[int, int], float]:
    words = [[w.strip(",!") for w in (t or "").lower().split() if len(w.strip(",!")) > 1] for t in TEXTS]
    counts = [Counter(_bucket(t) for t in w + [f"{a} {b}" for a, b in zip(w, w[1:])]) for w in words]
    df = Counter(b for c in counts[:4] for b in c)
    raw = [{b: n * (math.log(5 / (1 + df[b])) + 1) for b, n in c.items()} for c in counts]
    return {(i, b): v / math.sqrt(sum(x * x for x in r.values())) for i, r in enumerate(raw) for b, v in r.items()}


@pytest.mark.parametrize("words_at_once", [500_000, 4])
def test_weights_match_plain_python_without_a_shuffle(spark, monkeypatch, words_at_once):
    monkeypatch.setattr(term_rows, "WORDS_AT_ONCE", words_at_once)
    texts = _texts(spark)
    weights = D.tfidf(texts, D.baseline_window(texts))
    assert {(r.trace_id, r.bucket): r.weight for r in weights.collect()} == pytest.approx(_expected())
    for result in (weights, D.hashed_ngrams(texts)):
        assert "Exchange" not in result._jdf.queryExecution().executedPlan().toString()


def test_texts_without_terms_score_zero(spark):
    scores, _, basis = D.text_scores(_texts(spark), "response")
    weights = np.zeros((len(TEXTS), 1 << 18))
    for (i, bucket), value in _expected().items():
        weights[i, bucket] = value
    got = {r.trace_id: r.score for r in scores.collect()}
    assert [got[i] for i in range(len(TEXTS))] == pytest.approx(list(weights @ basis.vectors[:, 0]))
    assert got[2] == got[3] == 0.0
