"""Hand-made cases with known answers for the reports, detector, metrics and drift."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from helpers import DAY0, conformed_rows, raw_rows, scored
from tracewise.functions import stats
from tracewise.operators import analytics as A
from tracewise.operators import audit
from tracewise.operators import detector as H
from tracewise.operators import drift as D
from tracewise.operators import ingest as I
from tracewise.operators import metrics as M
from tracewise.operators import scorecard as V


def test_percentiles_interpolate(spark):
    df = conformed_rows(spark, [{"latency_ms": v} for v in (10.0, 20.0, 30.0, 40.0)])
    row = A.by_model(df).first()
    assert (row.p50_ms, row.p90_ms) == pytest.approx((25.0, 37.0))
    assert row.p99_ms == pytest.approx(39.7)


def test_percentiles_equal_numpy(spark):
    rng = np.random.default_rng(7)
    values = np.concatenate([rng.lognormal(5, 1.5, 3000), np.full(200, 30000.0), [0.0, -3.5, -0.001, 1e-300]])
    groups = rng.integers(0, 4, len(values))
    rows = [(int(g), float(v)) for g, v in zip(groups, values)] + [(1, None), (9, None)]
    df = spark.createDataFrame(rows, "g int, v double")
    probs = (0.0, 0.01, 0.5, 0.9, 0.99, 1.0)
    names = [f"q{i}" for i in range(len(probs))]
    got = stats.exact_percentiles(df, ["g"], "v", probs, names) \
        .select(F.col("_g.g").alias("g"), *names).orderBy("g").collect()
    assert [r.g for r in got] == [0, 1, 2, 3]
    for r in got:
        vals = np.sort(values[groups == r.g])
        for p, n in zip(probs, names):
            pos = p * (len(vals) - 1)
            lo, hi = int(np.floor(pos)), int(np.ceil(pos))
            want = vals[lo] + (vals[hi] - vals[lo]) * (pos - lo)
            assert r[n] == pytest.approx(want, rel=1e-12, abs=1e-300)


def test_throughput_ignores_idle_minutes(spark):
    ts = [DAY0, DAY0 + dt.timedelta(seconds=10), DAY0 + dt.timedelta(seconds=50), DAY0 + dt.timedelta(hours=1)]
    df = conformed_rows(spark, [{"ts": t} for t in ts])
    row = A.throughput(A.requests_per_minute(df)).first()
    assert (row.median_rpm, row.peak_rpm) == (2.0, 3)


def test_unpriced_model_keeps_row_and_is_audited(spark):
    df = conformed_rows(spark, [{"model": "known"}, {"model": "unknown", "cost_usd": None}])
    prices = spark.createDataFrame([("known", 1.0, 2.0)], "model string, price_in double, price_out double")
    priced = {r.model: r for r in I.price_traces(df, prices).collect()}
    assert priced["unknown"].priced_cost_usd is None
    issues = {r.model: r.issue for r in audit.cost_audit(df, prices).collect()}
    assert issues["unknown"] == "unpriced_model"


def test_timeout_outranks_error(spark):
    raw = raw_rows(spark, [{"is_error": True, "is_timeout": True, "latency_ms": None, "is_hallucination": True},
                           {"is_error": True, "latency_ms": 12.5, "is_hallucination": True}])
    rows = {r.trace_id: r for r in I.conform_traces(raw).collect()}
    assert (rows[1].status, rows[1].is_error, rows[1].latency_ms, rows[1].is_hallucination) == \
        ("timeout", False, 30000.0, False)
    assert (rows[2].status, rows[2].latency_ms, rows[2].is_hallucination) == ("error", 12.5, False)


def test_latest_delivery_wins_and_repeats_collapse(spark):
    t0 = DAY0
    raw = raw_rows(spark, [
        {"trace_id": 7, "ts": t0, "ingested_at": t0, "latency_ms": None},
        {"trace_id": 7, "ts": t0, "ingested_at": t0 + dt.timedelta(days=2), "latency_ms": 55.0},
        {"trace_id": 7, "ts": t0, "ingested_at": t0 + dt.timedelta(days=2), "latency_ms": 55.0},
        {"trace_id": 8, "ts": t0, "ingested_at": t0, "tenant": None, "prompt": None},
    ])
    rows = {r.trace_id: r for r in I.dedup_traces(raw).collect()}
    assert len(rows) == 2 and rows[7].latency_ms == 55.0 and rows[8].prompt is None


def test_groundedness_examples(spark):
    # Token sets compared exactly; U+3000 and tabs separate tokens.
    df = spark.createDataFrame([(1, "x y z", "y z w"), (2, "X", "x"), (3, "", ""), (4, None, None),
                                (5, "a　b\tc", "c b a")], "trace_id long, prompt string, response string")
    got = {r.trace_id: r.groundedness for r in H.groundedness(df).collect()}
    assert got == {1: 0.5, 2: 0.0, 3: 0.0, 4: 0.0, 5: 1.0}


def test_hedge_count_and_heuristic_cap(spark):
    terms = spark.createDataFrame([("supposedly",), ("as-everyone-knows",)], "token string")
    df = conformed_rows(spark, [
        {"prompt": "p q", "response": "supposedly supposedly as-everyone-knows supposedly supposedly"},
        {"prompt": "p q", "response": "supposedly, Supposedly as-everyone-knows."},
    ])
    counts = {r.trace_id: r.hedge_count for r in H.hedge_count(df, terms).collect()}
    assert counts == {1: 5, 2: 0}
    score = {r.trace_id: r.score for r in H.heuristic_score(df, terms).collect()}
    assert score[1] == pytest.approx(1.6)


def test_best_threshold_auc_and_ap(spark):
    counts = M.score_counts(scored(spark, [(0.9, True), (0.8, False), (0.7, True), (0.6, False)]))
    best = M.best_f1_threshold(counts).first()
    assert best.threshold == pytest.approx(0.7) and best.f1 == pytest.approx(0.8)
    q = M.auc_and_ap(counts).first()
    assert q.auc == pytest.approx(0.75) and q.ap == pytest.approx(5 / 6)
    tm = M.threshold_metrics(counts, 0.7).first()
    assert (tm.tp, tm.fp, tm.fn) == (2, 1, 0)


def test_all_equal_scores(spark):
    counts = M.score_counts(scored(spark, [(0.3, True), (0.3, False), (0.3, False), (0.3, False)]))
    q = M.auc_and_ap(counts).first()
    assert q.auc == pytest.approx(0.5) and q.ap == pytest.approx(0.25)


def test_no_positives_gives_null_auc(spark):
    counts = M.score_counts(scored(spark, [(0.3, False), (0.4, False)]))
    q = M.auc_and_ap(counts).first()
    assert q.auc is None and q.ap is None


def test_auc_matches_pairwise_count_with_ties(spark):
    rng = np.random.default_rng(3)
    s = np.round(rng.random(400), 2)
    y = rng.random(400) < 0.3
    q = M.auc_and_ap(M.score_counts(scored(spark, [(float(a), bool(b)) for a, b in zip(s, y)]))).first()
    pos, neg = s[y], s[~y]
    want = ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()) / (len(pos) * len(neg))
    assert q.auc == pytest.approx(want, rel=1e-12)
    thresholds = np.unique(s)[::-1]
    ap = sum(((s >= t) & y).sum() / (s >= t).sum() * ((s == t) & y).sum() for t in thresholds) / y.sum()
    assert q.ap == pytest.approx(ap, rel=1e-12)


def test_histogram_puts_one_in_last_bin(spark):
    df = spark.createDataFrame([(1.0, True), (0.0, True), (0.5, False)], "probability double, label boolean")
    h = {(r.label, r.bin): r.n for r in M.score_histogram(df).collect()}
    assert h[(True, 39)] == 1 and h[(True, 1)] == 1 and len(h) == 78


@pytest.mark.parametrize("n_days,expected", [(1, 1), (3, 2), (30, 12), (60, 24)])
def test_baseline_window_sizes(spark, n_days, expected):
    df = conformed_rows(spark, [{"ts": DAY0 + dt.timedelta(days=i)} for i in range(n_days)])
    w = D.baseline_window(df).collect()
    assert sum(r.is_baseline for r in w) == expected


def test_hashed_ngrams_terms(spark):
    df = spark.createDataFrame([(1, "A well-known x fact"), (2, ""), (3, None)], "trace_id long, response string")
    got = D.hashed_ngrams(df).collect()
    assert sum(r["count"] for r in got) == 5 and {r.trace_id for r in got} == {1}


def test_psi_and_kl_formula():
    assert D.psi_from_shares([0.5, 0.5], [0.75, 0.25]) == pytest.approx(0.274653, abs=1e-6)
    kl = 0.75 * np.log(0.75 / 0.5) + 0.25 * np.log(0.25 / 0.5)
    assert kl == pytest.approx(0.130812, abs=1e-6)


def test_constant_baseline_gives_zero_psi(spark):
    rows = [{"ts": DAY0 + dt.timedelta(days=d), "latency_ms": 5.0} for d in range(5) for _ in range(3)]
    df = conformed_rows(spark, rows)
    values = df.select("date", D.rounded(F.col("latency_ms")).alias("value"))
    window = D.baseline_window(df)
    inner = D.bin_edges(values, window)
    assert inner == [5.0] * 9
    psi = D.psi_and_kl(D.binned_distribution(values, window, inner)).collect()
    assert all(abs(r.psi) < 1e-12 and abs(r.kl) < 1e-12 for r in psi)


def test_grades_use_rounded_score(spark):
    df = spark.createDataFrame([(0.89996,), (0.8999,), (0.6,), (0.5999,), (None,)], "q double")
    got = [r.g for r in df.select(V.grade(stats.rint_round(F.col("q"))).alias("g")).collect()]
    assert got == ["A", "B", "D", "F", None]


def test_latency_term_with_zero_p99(spark):
    df = spark.createDataFrame([(0.0,), (4000.0,)], "p99 double")
    got = [r.h for r in df.select(V.latency_health(F.col("p99")).alias("h")).collect()]
    assert got == [1.0, 0.5]
