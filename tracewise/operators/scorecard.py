"""Quality scorecard: a weighted score and letter grade per model.

quality = 0.45 * (1 - hallucination rate)
        + 0.35 * (1 - (error rate + timeout rate))
        + 0.20 * latency health, where latency health is 1 up to a 2000 ms p99
          and 2000 / p99 above it.
The hallucination rate is the reviewed label, not a detector's output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracewise.functions.stats import rint_round
from tracewise.operators.analytics import by_model, count_rows, grouped_figures, rate_figures, sorted_report, total

# Weights of the three quality terms and the latency objective.
W_HALLUC, W_RELIABILITY, W_LATENCY = 0.45, 0.35, 0.20
LATENCY_SLO_MS = 2000.0
# Lowest rounded score of each letter grade, best first; anything lower is F.
GRADE_CUTS = (("A", 0.90), ("B", 0.80), ("C", 0.70), ("D", 0.60))


def latency_health(p99: Column, slo_ms: float = LATENCY_SLO_MS) -> Column:
    """1 when p99 is within the objective, else objective / p99 (no division by 0)."""
    return F.when(p99 <= F.lit(slo_ms), F.lit(1.0)).otherwise(F.lit(slo_ms) / p99)


def quality_score(halluc: Column, error: Column, timeout: Column, p99: Column) -> Column:
    """Unrounded weighted quality; null when p99 is null."""
    return (F.lit(W_HALLUC) * (1 - halluc) + F.lit(W_RELIABILITY) * (1 - (error + timeout))
            + F.lit(W_LATENCY) * latency_health(p99))


def grade(score: Column) -> Column:
    """Letter grade of an already rounded score; null score, null grade."""
    out = F.when(score.isNull(), F.lit(None).cast("string"))
    for letter, cut in GRADE_CUTS:
        out = out.when(score >= F.lit(cut), F.lit(letter))
    return out.otherwise(F.lit("F"))


def _score_and_grade(df: DataFrame) -> DataFrame:
    q = rint_round(quality_score(F.col("halluc_rate"), F.col("error_rate"), F.col("timeout_rate"),
                                 F.col("p99_ms")))
    return df.withColumn("quality_score", q).withColumn("grade", grade(F.col("quality_score")))


def model_scorecard(conformed: DataFrame) -> DataFrame:
    """by_model plus rounded quality score and grade, best first."""
    card = _score_and_grade(by_model(conformed).withColumn(
        "cost_per_1k_traces", rint_round(F.col("cost_per_1k_traces"))))
    return sorted_report(card, F.col("quality_score").desc_nulls_last(), F.col("model"))


def quality_grade(scorecard: DataFrame) -> DataFrame:
    """Model, rounded score and grade."""
    return scorecard.select("model", "quality_score", "grade")


def fleet_rollup(scorecard: DataFrame) -> DataFrame:
    """Trace-weighted quality and hallucination rate, best and worst model."""
    scored = F.col("quality_score").isNotNull()
    rank_key = F.struct((-F.col("quality_score")).alias("neg_q"), F.col("model").alias("m"))
    return scorecard.agg(
        F.sum("traces").cast("long").alias("total_traces"),
        F.sum("cost_usd").alias("total_cost_usd"),
        (F.sum(F.when(scored, F.col("quality_score") * F.col("traces")))
         / F.sum(F.when(scored, F.col("traces")))).alias("weighted_quality"),
        (F.sum(F.col("halluc_rate") * F.col("traces")) / F.sum("traces")).alias("weighted_halluc_rate"),
        F.min_by(F.when(scored, F.col("model")), F.when(scored, rank_key)).alias("best_model"),
        F.max_by(F.when(scored, F.col("model")), F.when(scored, rank_key)).alias("worst_model"),
    )


def scorecard_by_day(conformed: DataFrame) -> DataFrame:
    """Scorecard per (date, model) from that pair's own figures."""
    return sorted_report(scorecard_by(conformed, ["date", "model"]), "date", "model")


def scorecard_by_tenant(conformed: DataFrame) -> DataFrame:
    """Scorecard per tenant (null tenant as its own row), best first.

    The same weights, latency objective, rounding and grades as the model
    scorecard, from each tenant's own figures: the quality a tenant received.
    """
    card = scorecard_by(conformed, ["tenant"])
    return sorted_report(card, F.col("quality_score").desc_nulls_last(), F.col("tenant").asc_nulls_first())


def scorecard_by(conformed: DataFrame, keys: list[str]) -> DataFrame:
    """Traces, spend, p99, rates, rounded quality score and grade per group."""
    figures = [count_rows("traces"), total("cost_usd", "cost_usd"), *rate_figures()]
    return _score_and_grade(grouped_figures(conformed, keys, figures, (0.99,), ("p99_ms",)).select(
        *keys, "traces", "cost_usd", "p99_ms", "error_rate", "timeout_rate", "halluc_rate"))
