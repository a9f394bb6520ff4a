"""The fitted detector and the singular vectors against NumPy solutions."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tracewise.operators import detector as H
from tracewise.operators import drift as D


def _newton_logistic(z, y, w, c=1.0, iters=60):
    """Minimise 0.5|w|^2 + C sum(weight * logloss) with an unpenalised intercept."""
    x = np.hstack([np.ones((len(z), 1)), z])
    beta = np.zeros(x.shape[1])
    reg = np.eye(x.shape[1]) / c
    reg[0, 0] = 0.0
    for _ in range(iters):
        p = 1.0 / (1.0 + np.exp(-x @ beta))
        grad = x.T @ (w * (p - y)) + reg @ beta
        hess = (x * (w * p * (1 - p))[:, None]).T @ x + reg
        beta -= np.linalg.solve(hess, grad)
    return beta


def test_logistic_detector_matches_newton(spark):
    rng = np.random.default_rng(11)
    n = 600
    feats = rng.normal(size=(n, 6))
    y = (feats[:, 0] * 1.5 - feats[:, 1] + rng.normal(size=n) > 1.0)
    rows = [(i, *map(float, feats[i]), bool(y[i])) for i in range(n)]
    df = spark.createDataFrame(rows, "trace_id long, " + ", ".join(f"{f} double" for f in H.FEATURES)
                               + ", is_hallucination boolean")
    std = H.fit_standardizer(df)
    model = H.train_detector(H.standardize(df, std), std)
    z = (feats - feats.mean(axis=0)) / feats.std(axis=0)
    pos = y.sum()
    w = np.where(y, n / (2.0 * pos), n / (2.0 * (n - pos)))
    beta = _newton_logistic(z, y.astype(float), w)
    got = np.array([model.intercept] + [model.coefficients[f] for f in H.FEATURES])
    assert got == pytest.approx(beta, abs=1e-5)


def test_singular_vectors_match_numpy(spark):
    rng = np.random.default_rng(5)
    n_rows, n_cols = 120, 40
    dense = np.where(rng.random((n_rows, n_cols)) < 0.2, rng.random((n_rows, n_cols)), 0.0)
    dense[:, :5] += 0.5
    buckets = np.arange(n_cols) * 997 + 3
    rows = []
    for i in range(n_rows):
        nz = np.nonzero(dense[i])[0]
        rows.append((i, [int(b) for b in buckets[nz]], [float(v) for v in dense[i, nz]]))
    packed = spark.createDataFrame(rows, "trace_id long, buckets array<long>, weights array<double>")
    basis = D.top_singular_vectors(packed, k=3, extra=8, tol=1e-11)
    _, s, vt = np.linalg.svd(dense, full_matrices=False)
    assert basis.values == pytest.approx(s[:3], rel=1e-8)
    for j in range(3):
        want = vt[j] * np.sign(vt[j][np.argmax(np.abs(vt[j]))])
        assert basis.vectors[buckets, j] == pytest.approx(want, abs=1e-6)


def test_leading_vector_is_non_negative_on_tfidf(spark, data_dir):
    from tracewise.plans.drifting import text_traces
    scores, window, basis = D.text_scores(text_traces(spark, f"{data_dir}/sf0.001"), "response")
    assert basis.vectors[:, 0].min() >= -1e-9
    vals = scores.agg(F.min("score"), F.max("score")).first()
    assert vals[0] >= -1e-9 and vals[1] <= 1 + 1e-9
