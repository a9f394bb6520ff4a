"""Text drift jobs over a data root, and the numeric-column drift pieces.

Drift compares every day with the earliest days that have data.  For text,
the compared value is each trace's projection on the leading singular vector
of the baseline TF-IDF matrix; for a numeric column it is the column itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracewise.operators import drift as D
from tracewise.operators import drift_terms
from tracewise.operators import sampling as P
from tracewise.operators.term_rows import packed_ngrams, weighted
from tracewise.plans.snapshot import conformed_snapshot
from tracewise.sources.staging import stage

DEFAULT_SEED = 1234


def text_traces(spark: SparkSession, root: str, text_col: str = "response", per_day: int | None = None,
                seed: int = DEFAULT_SEED) -> DataFrame:
    """trace_id, date and one text column; every trace, or a seeded per-day sample."""
    conformed = conformed_snapshot(spark, root)
    if per_day is None:
        return conformed.select("trace_id", "date", F.col(text_col))
    sample = P.daily_sample(conformed, per_day, seed).select("trace_id")
    return conformed.join(sample, "trace_id", "left_semi").select("trace_id", "date", F.col(text_col))


def baseline_window_job(spark: SparkSession, root: str, baseline_frac: float = D.BASELINE_FRAC) -> DataFrame:
    """Dates with data, numbered, with the baseline marked."""
    return D.baseline_window(conformed_snapshot(spark, root), baseline_frac).orderBy("date")


def hashed_ngrams_job(spark: SparkSession, root: str) -> DataFrame:
    """Hashed unigram and bigram counts of every response."""
    return D.hashed_ngrams(text_traces(spark, root))


def tfidf_job(spark: SparkSession, root: str) -> DataFrame:
    """Baseline-fitted TF-IDF weights of every response."""
    t = text_traces(spark, root)
    return D.tfidf(t, D.baseline_window(t))


def svd_embedding_job(spark: SparkSession, root: str, components: int = 8) -> DataFrame:
    """Eight-dimensional embedding of every response from the baseline's top singular vectors."""
    t = text_traces(spark, root)
    window = stage(D.baseline_window(t), "baseline-window")
    packed = stage(packed_ngrams(t, "response", "trace_id", "date"), "ngrams")
    n = D.baseline_count(packed, window)
    idf = D.idf_array(D.fit_idf(packed, window, n), n)
    baseline = packed.join(D.baseline_dates(window), "date", "left_semi").select("buckets", "counts")
    return D.project(packed, idf, D.top_singular_vectors(weighted(baseline, idf), k=components))


def drift_score_job(spark: SparkSession, root: str) -> DataFrame:
    """Projection of every response on the leading baseline vector."""
    scores, _, _ = D.text_scores(text_traces(spark, root), "response")
    return scores


def _latency_values(spark: SparkSession, root: str, column: str = "latency_ms"):
    conformed = conformed_snapshot(spark, root)
    values = conformed.where(F.col(column).isNotNull()).select("date", D.rounded(F.col(column)).alias("value"))
    return values, D.baseline_window(conformed)


def baseline_bin_edges_job(spark: SparkSession, root: str, column: str = "latency_ms") -> DataFrame:
    """Decile edges of a numeric column over the baseline days."""
    values, window = _latency_values(spark, root, column)
    return D.edges_frame(spark, D.bin_edges(values, window))


def binned_distribution_job(spark: SparkSession, root: str, column: str = "latency_ms") -> DataFrame:
    """Shares of a numeric column in the ten baseline bins, baseline and per day."""
    values, window = _latency_values(spark, root, column)
    return D.binned_distribution(values, window, D.bin_edges(values, window)).orderBy("window", "bin")


def psi_job(spark: SparkSession, root: str, column: str = "latency_ms") -> DataFrame:
    """PSI of every day's distribution of a numeric column against the baseline."""
    values, window = _latency_values(spark, root, column)
    return D.psi_and_kl(D.binned_distribution(values, window, D.bin_edges(values, window))) \
        .select("date", "psi").orderBy("date")


def kl_divergence_job(spark: SparkSession, root: str, column: str = "latency_ms") -> DataFrame:
    """KL divergence of every day's distribution from the baseline."""
    values, window = _latency_values(spark, root, column)
    return D.psi_and_kl(D.binned_distribution(values, window, D.bin_edges(values, window))) \
        .select("date", "kl").orderBy("date")


def latency_psi_by_model_job(spark: SparkSession, root: str, column: str = "latency_ms") -> DataFrame:
    """Per model and day, PSI and KL of a numeric column against that model's own baseline days.

    The fleet-wide PSI mixes models, so a shift in one model's latency can
    hide behind a change in the traffic mix; here each model is binned by its
    own baseline deciles.  Baseline days are the fleet's (the earliest 40 %
    of dates with data); a null model is a group of its own.
    """
    conformed = conformed_snapshot(spark, root)
    values = conformed.where(F.col(column).isNotNull()).select("model", "date", D.rounded(F.col(column)).alias("value"))
    marked = values.join(F.broadcast(D.baseline_window(conformed)), "date")
    return D.grouped_psi(marked, ["model"]).drop("mean").orderBy("model", "date")


def drift_timeline_job(spark: SparkSession, root: str, per_day: int | None = None,
                       text_col: str = "response", seed: int = DEFAULT_SEED) -> DataFrame:
    """Daily text-drift timeline with alert and watch flags."""
    scores, window, _ = D.text_scores(text_traces(spark, root, text_col, per_day, seed), text_col)
    return D.drift_timeline(scores, window)


def prompt_drift_timeline_job(spark: SparkSession, root: str, per_day: int | None = None,
                              seed: int = DEFAULT_SEED) -> DataFrame:
    """Daily drift timeline of prompt text."""
    return drift_timeline_job(spark, root, per_day, "prompt", seed)


def tenant_drift_timeline_job(spark: SparkSession, root: str) -> DataFrame:
    """Daily response drift of every tenant against that tenant's own first days.

    One text model serves the whole fleet, so the scores of tenants compare.
    """
    scores = drift_score_job(spark, root)
    tenants = conformed_snapshot(spark, root).select("trace_id", "tenant")
    return D.grouped_timeline(scores.join(tenants, "trace_id"), ["tenant"])


def drift_summary_job(spark: SparkSession, root: str, per_day: int | None = None,
                      seed: int = DEFAULT_SEED) -> DataFrame:
    """Alert days, first alert and baseline days of the response drift timeline."""
    scores, window, _ = D.text_scores(text_traces(spark, root, "response", per_day, seed), "response")
    return D.drift_summary(D.drift_timeline(scores, window), window)


def drift_drivers_job(spark: SparkSession, root: str, text_col: str = "response", k: int = 20) -> DataFrame:
    """The words and word pairs that set each later day apart from the baseline."""
    traces = text_traces(spark, root, text_col)
    return drift_terms.drift_drivers(traces, D.baseline_window(traces), text_col, k)
