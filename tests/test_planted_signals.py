"""Laws the given tables satisfy: drift at the cutover, detector quality, regressions.

The tables change answer wording and topic mix from the cutover day on, and
one model slows down and hallucinates more.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tracewise.operators import analytics as A
from tracewise.plans import detection, drifting, reports
from tracewise.plans.snapshot import conformed_snapshot


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.01"


def test_drift_alerts_from_the_cutover(spark, root):
    timeline = drifting.drift_timeline_job(spark, root).toPandas()
    cutover = timeline["date"].min() + dt.timedelta(days=40)
    before = timeline[timeline["date"] < cutover]
    after = timeline[timeline["date"] >= cutover]
    assert not before["alert"].any()
    assert after["alert"].all()
    assert after["psi"].mean() - before["psi"].mean() > 0.1
    assert (timeline["psi"] >= 0).all() and (timeline["kl"] >= -1e-12).all()
    summary = drifting.drift_summary_job(spark, root).first()
    assert summary.first_alert_day == cutover and summary.n_baseline_days == 24


def test_detector_beats_random(spark, root):
    report = detection.detector_report_job(spark, root).first()
    assert report.clf_auc > 0.75
    assert report.clf_ap > 3 * report.random_ap and report.clf_ap > report.random_ap + 0.15
    assert report.clf_precision > 0.3 and report.clf_recall > 0.3 and report.clf_f1 > 0.35
    assert report.heur_auc > 0.65


def test_detector_coefficient_signs(spark, root):
    coef = {r.term: r.coefficient for r in detection.train_detector_job(spark, root).collect()}
    assert coef["groundedness"] < 0 < coef["hedge_count"]


def test_slow_model_regresses(spark, root):
    rows = {r.model: r for r in reports.tail_latency_regression_job(spark, root).collect()}
    assert rows["kestrel-xl-3"].regressed
    assert sum(r.regressed for r in rows.values()) >= 1


def test_rates_rise_after_cutover(spark, root):
    rows = {r.regime: r for r in reports.regime_comparison_job(spark, root).collect()}
    assert rows["drift"].halluc_rate > rows["baseline"].halluc_rate
    assert rows["drift"].error_rate > rows["baseline"].error_rate


def test_rollups_reconcile(spark, root):
    assert all(r.cost_matches and r.tokens_match for r in reports.rollup_reconciliation_job(spark, root).collect())


def test_approximate_percentiles_within_rank_error(spark, root):
    conformed = conformed_snapshot(spark, root)
    lat = {m: np.sort(np.array([r.latency_ms for r in rows]))
           for m, rows in _by_model(conformed).items()}
    for r in A.approx_latency_by_model(conformed).collect():
        vals = lat[r.model]
        for p, v in ((0.5, r.p50_ms), (0.9, r.p90_ms), (0.99, r.p99_ms)):
            assert v in set(vals)
            share = np.searchsorted(vals, v, side="right") / len(vals)
            assert p - 0.01 <= share <= p + 0.01
        assert r.p50_ms <= r.p90_ms <= r.p99_ms


def test_approximate_overview(spark, root):
    conformed = conformed_snapshot(spark, root)
    exact = A.fleet_overview(conformed).first()
    approx = A.approx_fleet_overview(conformed).first()
    assert approx.total_traces == exact.total_traces and approx.total_cost == pytest.approx(exact.total_cost)
    assert abs(approx.tenants - exact.tenants) <= 0.05 * exact.tenants
    assert abs(approx.models - exact.models) <= 0.05 * exact.models


def _by_model(conformed):
    out: dict[str, list] = {}
    for r in conformed.where(F.col("latency_ms").isNotNull()).select("model", "latency_ms").collect():
        out.setdefault(r.model, []).append(r)
    return out
