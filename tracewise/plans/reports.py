"""Report jobs over a data root: each reads the tables and returns a DataFrame.

A data root holds ``traces``, ``trace_resends``, ``model_prices`` and
``hedge_terms``.  Every job conforms the delivered traces (latest delivery per
trace) and then runs one report, so its work grows with the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracewise.operators import analytics, audit, billing, concurrency, ingest, scorecard
from tracewise.plans.snapshot import conformed_snapshot
from tracewise.session import configure, work_path
from tracewise.sources import tables

# Model whose daily p99 the latency band report shows by default.
BAND_MODEL = "kestrel-xl-3"


def conformed(spark: SparkSession, root: str, cutover=None) -> DataFrame:
    """Conformed traces of a data root, from the run's shared snapshot."""
    return conformed_snapshot(spark, root, cutover)


def dedup_traces_job(spark: SparkSession, root: str) -> DataFrame:
    """Latest delivery of every trace, stored columns unchanged."""
    configure(spark)
    return ingest.dedup_traces(tables.read_traces(spark, root))


def classify_status_job(spark: SparkSession, root: str) -> DataFrame:
    """Status, fixed latency and label of every distinct delivery."""
    configure(spark)
    return ingest.classify_status(tables.read_traces(spark, root))


def tag_regime_job(spark: SparkSession, root: str, cutover=None) -> DataFrame:
    """Request day and regime of every trace."""
    configure(spark)
    return ingest.tag_regime(tables.read_traces(spark, root), cutover)


def conform_traces_job(spark: SparkSession, root: str, cutover=None) -> DataFrame:
    """The conformed trace table, computed from the deliveries."""
    configure(spark)
    return ingest.conform_traces(tables.read_traces(spark, root), cutover)


def price_traces_job(spark: SparkSession, root: str) -> DataFrame:
    """Every conformed trace priced from the price book."""
    return ingest.price_traces(conformed(spark, root), tables.read_prices(spark, root))


def quarantine_traces_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Conformed traces failing a row check, written as their own table.

    The trace table keeps every row; the quarantine table only lists which
    traces failed which check.
    """
    out = out or work_path(spark, "quarantine")
    (ingest.quarantine_traces(conformed(spark, root)).write.mode("overwrite")
     .option("compression", "zstd").partitionBy("date").parquet(out))
    return spark.read.schema("trace_id bigint, reason string, date date").parquet(out) \
        .select("trace_id", "date", "reason")


def scan_traces_job(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Deliveries and re-exports read as one data set, columns matched by name."""
    configure(spark)
    return tables.scan_traces(spark, root, start, end)


def fleet_overview_job(spark: SparkSession, root: str) -> DataFrame:
    """Headline fleet row."""
    return analytics.fleet_overview(conformed(spark, root))


def by_model_job(spark: SparkSession, root: str) -> DataFrame:
    """Cost, tokens, latency and rates per model."""
    return analytics.by_model(conformed(spark, root))


def by_day_job(spark: SparkSession, root: str) -> DataFrame:
    """Daily series."""
    return analytics.by_day(conformed(spark, root))


def by_tenant_job(spark: SparkSession, root: str) -> DataFrame:
    """Chargeback per tenant."""
    return analytics.by_tenant(conformed(spark, root))


def by_model_day_job(spark: SparkSession, root: str) -> DataFrame:
    """Latency percentiles per day and model."""
    return analytics.by_model_day(conformed(spark, root))


def requests_per_minute_job(spark: SparkSession, root: str) -> DataFrame:
    """Traces per busy minute."""
    return analytics.requests_per_minute(conformed(spark, root))


def throughput_job(spark: SparkSession, root: str) -> DataFrame:
    """Median, p95 and peak requests per busy minute."""
    return analytics.throughput(analytics.requests_per_minute(conformed(spark, root)))


def latency_bands_job(spark: SparkSession, root: str, model: str = BAND_MODEL) -> DataFrame:
    """Daily fleet latency bands next to one model's p99."""
    return analytics.latency_bands(conformed(spark, root), model)


def model_ranking_job(spark: SparkSession, root: str) -> DataFrame:
    """Every priced model ranked by spend and by tokens."""
    return analytics.model_ranking(conformed(spark, root), tables.read_prices(spark, root))


def regime_comparison_job(spark: SparkSession, root: str, cutover=None) -> DataFrame:
    """Rates before and after the cutover."""
    return analytics.regime_comparison(conformed(spark, root, cutover))


def tail_latency_regression_job(spark: SparkSession, root: str, cutover=None, factor: float = 1.4) -> DataFrame:
    """Models whose ok-call p99 grew by more than ``factor`` after the cutover."""
    return analytics.tail_latency_regression(conformed(spark, root, cutover), factor)


def approx_latency_by_model_job(spark: SparkSession, root: str) -> DataFrame:
    """Per-model latency percentiles from bounded sketches."""
    return analytics.approx_latency_by_model(conformed(spark, root))


def approx_fleet_overview_job(spark: SparkSession, root: str) -> DataFrame:
    """Fleet headline row from one pass of sketches."""
    return analytics.approx_fleet_overview(conformed(spark, root))


def model_scorecard_job(spark: SparkSession, root: str) -> DataFrame:
    """Quality score and grade per model."""
    return scorecard.model_scorecard(conformed(spark, root))


def quality_grade_job(spark: SparkSession, root: str) -> DataFrame:
    """Rounded score and grade per model."""
    return scorecard.quality_grade(scorecard.model_scorecard(conformed(spark, root)))


def fleet_rollup_job(spark: SparkSession, root: str) -> DataFrame:
    """Fleet row of the scorecard."""
    return scorecard.fleet_rollup(scorecard.model_scorecard(conformed(spark, root)))


def scorecard_by_day_job(spark: SparkSession, root: str) -> DataFrame:
    """Scorecard per day and model."""
    return scorecard.scorecard_by_day(conformed(spark, root))


def integrity_audit_job(spark: SparkSession, root: str) -> DataFrame:
    """Integrity figures of the delivered trace table."""
    configure(spark)
    raw = tables.read_traces(spark, root)
    return audit.integrity_audit(raw, ingest.conform_traces(raw), tables.stored_columns(spark, root, "traces"))


def cost_audit_job(spark: SparkSession, root: str) -> DataFrame:
    """Traces whose billed cost disagrees with the price book."""
    return audit.cost_audit(conformed(spark, root), tables.read_prices(spark, root))


def rollup_reconciliation_job(spark: SparkSession, root: str) -> DataFrame:
    """Breakdowns by model, date and tenant reconciled with the totals."""
    return audit.rollup_reconciliation(conformed(spark, root))


def scorecard_by_tenant_job(spark: SparkSession, root: str) -> DataFrame:
    """Scorecard per tenant."""
    return scorecard.scorecard_by_tenant(conformed(spark, root))


def latency_slo_breaches_job(spark: SparkSession, root: str, slo_ms: float = 2000.0) -> DataFrame:
    """Ok calls over the latency objective per day and model."""
    return analytics.latency_slo_breaches(conformed(spark, root), slo_ms)


def rollout_impact_job(spark: SparkSession, root: str, cutover=None, flag: str = "is_hallucination") -> DataFrame:
    """The change of a failure rate at the cutover, split into traffic and answers per model and topic."""
    return analytics.rollout_impact(conformed(spark, root, cutover), flag)


def chargeback_restatement_job(spark: SparkSession, root: str) -> DataFrame:
    """Invoiced and owed sums per month and tenant."""
    configure(spark)
    return billing.chargeback_restatement(tables.read_traces(spark, root), tables.read_resends(spark, root))


def model_switch_whatif_job(spark: SparkSession, root: str) -> DataFrame:
    """What every tenant's traffic on one model would cost on the others, and how often it would fail there."""
    return billing.model_switch_whatif(conformed(spark, root), tables.read_prices(spark, root))


def peak_concurrency_job(spark: SparkSession, root: str) -> DataFrame:
    """Most calls in flight at once, per day, for each model and the fleet."""
    return concurrency.peak_concurrency(conformed_snapshot(spark, root))
