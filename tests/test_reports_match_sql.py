"""Every batch report equals its DuckDB statement, on regular and on odd data.

The odd tables carry nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from conftest import assert_frames_match, duck
from tracewise.operators import sql_statements as sql
from tracewise.plans import detection, drifting, reports, storage

CASES = [
    ("dedup_traces", reports.dedup_traces_job, sql.DEDUP_TRACES_SQL, ["trace_id"]),
    ("classify_status", reports.classify_status_job, sql.CLASSIFY_STATUS_SQL, ["trace_id", "ingested_at"]),
    ("tag_regime", reports.tag_regime_job, sql.TAG_REGIME_SQL, ["trace_id"]),
    ("conform_traces", reports.conform_traces_job, sql.CONFORM_TRACES_SQL, ["trace_id"]),
    ("price_traces", reports.price_traces_job, sql.PRICE_TRACES_SQL, ["trace_id"]),
    ("quarantine_traces", reports.quarantine_traces_job, sql.QUARANTINE_TRACES_SQL, ["trace_id", "reason"]),
    ("fleet_overview", reports.fleet_overview_job, sql.FLEET_OVERVIEW_SQL, None),
    ("by_model", reports.by_model_job, sql.BY_MODEL_SQL, ["model"]),
    ("by_day", reports.by_day_job, sql.BY_DAY_SQL, ["date"]),
    ("by_tenant", reports.by_tenant_job, sql.BY_TENANT_SQL, ["tenant"]),
    ("by_model_day", reports.by_model_day_job, sql.BY_MODEL_DAY_SQL, ["date", "model"]),
    ("requests_per_minute", reports.requests_per_minute_job, sql.REQUESTS_PER_MINUTE_SQL, ["minute"]),
    ("throughput", reports.throughput_job, sql.THROUGHPUT_SQL, None),
    ("latency_bands", reports.latency_bands_job, sql.LATENCY_BANDS_SQL, ["date"]),
    ("model_ranking", reports.model_ranking_job, sql.MODEL_RANKING_SQL, ["model"]),
    ("regime_comparison", reports.regime_comparison_job, sql.REGIME_COMPARISON_SQL, ["regime"]),
    ("tail_latency_regression", reports.tail_latency_regression_job, sql.TAIL_LATENCY_REGRESSION_SQL, ["model"]),
    ("model_scorecard", reports.model_scorecard_job, sql.MODEL_SCORECARD_SQL, ["model"]),
    ("quality_grade", reports.quality_grade_job, sql.QUALITY_GRADE_SQL, ["model"]),
    ("fleet_rollup", reports.fleet_rollup_job, sql.FLEET_ROLLUP_SQL, None),
    ("scorecard_by_day", reports.scorecard_by_day_job, sql.SCORECARD_BY_DAY_SQL, ["date", "model"]),
    ("scorecard_by_tenant", reports.scorecard_by_tenant_job, sql.SCORECARD_BY_TENANT_SQL, ["tenant"]),
    ("latency_slo_breaches", reports.latency_slo_breaches_job, sql.LATENCY_SLO_BREACHES_SQL, ["date", "model"]),
    ("rollout_impact", reports.rollout_impact_job, sql.ROLLOUT_IMPACT_SQL, ["model", "topic"]),
    ("chargeback_restatement", reports.chargeback_restatement_job, sql.CHARGEBACK_RESTATEMENT_SQL, ["month", "tenant"]),
    ("model_switch_whatif", reports.model_switch_whatif_job, sql.MODEL_SWITCH_WHATIF_SQL, ["tenant", "model", "other_model"]),
    ("integrity_audit", reports.integrity_audit_job, sql.INTEGRITY_AUDIT_SQL, None),
    ("cost_audit", reports.cost_audit_job, sql.COST_AUDIT_SQL, ["trace_id"]),
    ("rollup_reconciliation", reports.rollup_reconciliation_job, sql.ROLLUP_RECONCILIATION_SQL, ["dimension"]),
    ("ingest_traces", storage.ingest_traces_job, sql.INGEST_TRACES_SQL, ["trace_id"]),
    ("replace_days", storage.replace_days_job, sql.REPLACE_DAYS_SQL, ["trace_id"]),
    ("upsert_traces", storage.upsert_traces_job, sql.UPSERT_TRACES_SQL, ["trace_id"]),
    ("groundedness", detection.groundedness_job, sql.GROUNDEDNESS_SQL, ["trace_id"]),
    ("hedge_count", detection.hedge_count_job, sql.HEDGE_COUNT_SQL, ["trace_id"]),
    ("detector_features", detection.detector_features_job, sql.DETECTOR_FEATURES_SQL, ["trace_id"]),
    ("heuristic_score", detection.heuristic_score_job, sql.HEURISTIC_SCORE_SQL, ["trace_id"]),
    ("pr_curve", detection.pr_curve_job, sql.PR_CURVE_SQL, ["threshold"]),
    ("best_f1_threshold", detection.best_f1_threshold_job, sql.BEST_F1_THRESHOLD_SQL, None),
    ("threshold_metrics", detection.threshold_metrics_job, sql.THRESHOLD_METRICS_SQL, None),
    ("roc_auc", detection.roc_auc_job, sql.ROC_AUC_SQL, None),
    ("average_precision", detection.average_precision_job, sql.AVERAGE_PRECISION_SQL, None),
    ("baseline_window", drifting.baseline_window_job, sql.BASELINE_WINDOW_SQL, ["date"]),
    ("baseline_bin_edges", drifting.baseline_bin_edges_job, sql.BASELINE_BIN_EDGES_SQL, ["edge_index"]),
    ("binned_distribution", drifting.binned_distribution_job, sql.BINNED_DISTRIBUTION_SQL, ["window", "bin"]),
    ("psi", drifting.psi_job, sql.PSI_SQL, ["date"]),
    ("latency_psi_by_model", drifting.latency_psi_by_model_job, sql.LATENCY_PSI_BY_MODEL_SQL, ["model", "date"]),
    ("kl_divergence", drifting.kl_divergence_job, sql.KL_DIVERGENCE_SQL, ["date"]),
    ("hashed_ngrams", drifting.hashed_ngrams_job, sql.HASHED_NGRAMS_SQL, ["trace_id", "bucket"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,statement,keys", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, data_dir, folder, name, job, statement, keys):
    root = f"{data_dir}/{folder}"
    got = job(spark, root).toPandas()
    exp = duck(root).execute(statement).df()
    assert_frames_match(got, exp, keys)
