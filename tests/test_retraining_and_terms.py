"""Weekly retraining and drifting terms, against plain Python and NumPy on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tracewise.operators import backtest
from tracewise.operators.detector import FEATURES
from tracewise.operators.drift import baseline_window
from tracewise.operators.drift_terms import drift_drivers

DAY0 = dt.date(2025, 3, 1)


def newton(x, y):
    """Minimiser of 0.5 |w|^2 + sum of class-balanced log losses, the intercept unpenalised."""
    weight = np.where(y, len(y) / 2 / y.sum(), len(y) / 2 / (~y).sum())
    x, ridge, w = np.hstack([np.ones((len(x), 1)), x]), np.diag([0.0] + [1.0] * x.shape[1]), np.zeros(x.shape[1] + 1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + ridge, x.T @ (weight * (p - y)) + ridge @ w)
    return w


def test_backtest_equals_a_solve_for_each_week(spark, tmp_path):
    """Week 3 has no rows, and the first weeks no hallucination."""
    rng = np.random.default_rng(3)
    days = np.sort(rng.choice([d for d in range(56) if d // 7 != 3], 900))
    x = rng.normal(size=(900, 6)) * [1, 2, 30, 1, 1, 0]
    y = (x[:, 0] - 0.03 * x[:, 2] * (days / 30) + rng.normal(size=900) > 0.8) & (days >= 14)
    rows = [(*map(float, f), bool(label), DAY0 + dt.timedelta(int(d))) for f, label, d in zip(x, y, days)]
    df = spark.createDataFrame(rows, ", ".join(f"{f} double" for f in FEATURES) + ", is_hallucination boolean, date date").repartition(4)
    week, fitted = days // 7, {}
    for k in (2, 4, 5, 6, 7):
        own = week < k
        scale = x[own].std(0)
        scale[scale == 0] = 1
        if y[own].any():
            w = newton((x[own] - x[own].mean(0)) / scale, y[own])
            fitted[k] = w, 1 / (1 + np.exp(-(w[0] + (x - x[own].mean(0)) / scale @ w[1:])))

    for first in (2, 4):
        got = {r["week_start"]: r for r in backtest.detector_backtest(df, DAY0, first, f"{tmp_path}/{first}").collect()}
        assert sorted(got) == [DAY0 + dt.timedelta(7 * k) for k in (2, 4, 5, 6, 7) if k >= first]
        kept = {r["model_week"]: r for r in spark.read.parquet(f"{tmp_path}/{first}").collect()}
        assert set(kept) == {k for k in fitted if k >= first}
        for k, (w, p) in fitted.items():
            if k < first:
                continue
            assert np.allclose([kept[k]["intercept"], *kept[k]["coefficients"]], w, atol=1e-7)
            row, now = got[DAY0 + dt.timedelta(7 * k)], week == k
            auc = lambda score: np.mean([(a > b) + (a == b) / 2 for a in score[now & y] for b in score[now & ~y]])
            assert (row["n_train"], row["n_test"]) == ((week < k).sum(), now.sum()) and math.isclose(row["prevalence"], y[now].mean())
            assert math.isclose(row["auc"], auc(p), abs_tol=1e-9)
            assert row["frozen_auc"] is None if first == 2 else math.isclose(row["frozen_auc"], auc(fitted[4][1]), abs_tol=1e-9)
            train = week < k
            best = max(p[train], key=lambda t: (2 * (y & train & (p >= t)).sum() / ((train & (p >= t)).sum() + y[train].sum()), -t))
            flagged = now & (p >= best - 1e-9)
            assert math.isclose(row["precision"], y[flagged].mean()) and math.isclose(row["recall"], y[flagged].sum() / y[now].sum())
    first_row = backtest.detector_backtest(df, DAY0, 2).first()
    assert first_row["auc"] is None and first_row["precision"] is None and first_row["n_test"] > 0


def terms_of(text):
    tokens = re.findall(r"\w{2,}", (text or "").lower())
    return {*tokens, *(f"{a} {b}" for a, b in zip(tokens, tokens[1:]))}


@pytest.mark.parametrize("k", [3, 20, 500])
def test_drift_drivers(spark, k):
    """Includes words that only the baseline has, a day with hardly any text, and ties."""
    rng = random.Random(1)
    words = [f"w{i}" for i in range(40)] + ["Übung", "naïve", "x"]
    rows = []
    for day in range(6):
        for _ in range([30, 40, 35, 25, 3, 30][day]):
            pool = words[:30] if day < 3 else words[8:]
            rows.append((DAY0 + dt.timedelta(day), " ".join(rng.choices(pool, k=rng.choice([0, 1, 2, 6])) if day != 4 else ["w9"])))
    rows += [(DAY0, None), (DAY0 + dt.timedelta(5), None), (None, "no day")]
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "trace_id long, date date, response string").repartition(3)
    base = {DAY0, DAY0 + dt.timedelta(1)}
    counts, sizes = Counter(), Counter()
    for date, text in rows:
        if date:
            sizes["base" if date in base else date] += 1
            counts.update(("base" if date in base else date, t) for t in terms_of(text))

    def score(a, n, b, m):
        cells = [(a, n, a + b), (b, m, a + b), (n - a, n, n + m - a - b), (m - b, m, n + m - a - b)]
        return round(2 * sum(o * math.log(o * (n + m) / (row * column)) for o, row, column in cells if o), 6)

    expected = []
    for date in sorted({d for d, _ in rows if d} - base):
        found = {t for d, t in counts if d in ("base", date)}
        scored = [(-score(counts[date, t], sizes[date], counts["base", t], sizes["base"]), t) for t in found]
        expected += [(date, i + 1, t, counts[date, t] / sizes[date], counts["base", t] / sizes["base"], -s) for i, (s, t) in enumerate(sorted(scored)[:k])]
    got = [tuple(r) for r in drift_drivers(df, baseline_window(df), k=k).collect()]
    assert [r[:3] for r in got] == [r[:3] for r in expected]
    assert np.allclose([r[3:] for r in got], [r[3:] for r in expected], atol=1e-6)
    assert any(r[3] == 0 for r in got)
