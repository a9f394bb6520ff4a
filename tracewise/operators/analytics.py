"""Fleet reports over conformed traces: spend, tokens, latency and reliability.

Every report is one lazy plan.  Additive figures and exact latency percentiles come
from the same histogram, so a report scans the table twice, the second time only
for the latencies near the wanted ranks.
Failure and hallucination rates are means of the flag over all rows, failed
calls included.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracewise.functions.stats import exact_percentiles, group_key, sums_with_percentiles

P50_P90_P99 = (0.5, 0.9, 0.99)
RATES = (("error", "error_rate"), ("timeout", "timeout_rate"), ("hallucination", "halluc_rate"))


def _rate(flag: str) -> Column:
    return F.avg(F.col(flag).cast("double"))


def _rates() -> list[Column]:
    return [_rate(f"is_{flag}").alias(name) for flag, name in RATES]


@dataclass(frozen=True)
class Figure:
    """A report column made of sums: ``total``, or ``total`` over ``count`` if that is given."""

    name: str
    total: Column
    count: Column | None = None
    times: float = 1.0

    def parts(self) -> dict[str, Column]:
        return {f"_{self.name}_total": self.total} | ({} if self.count is None else {f"_{self.name}_count": self.count})

    def column(self) -> Column:
        total = F.col(f"_{self.name}_total")
        if self.count is None:
            return total.alias(self.name)
        count = F.col(f"_{self.name}_count")
        return F.when(count > 0, total / count * F.lit(self.times)).alias(self.name)


def count_rows(name: str) -> Figure:
    """Number of rows."""
    return Figure(name, F.count(F.lit(1)))


def total(column: str, name: str) -> Figure:
    """Sum of a column; null if it has no values."""
    return Figure(name, F.sum(column))


def mean(column: str, name: str, times: float = 1.0) -> Figure:
    """Mean of a column or flag over its values."""
    return Figure(name, F.sum(F.col(column).cast("double")), F.count(column), times)


def rate_figures() -> list[Figure]:
    """Shares of failed, timed-out and hallucinated calls among all rows."""
    return [mean(f"is_{flag}", name) for flag, name in RATES]


def sorted_report(df: DataFrame, *order) -> DataFrame:
    """Order a report; ranges of rows are sorted in tasks of their own, however many tenants or days there are."""
    return df.orderBy(*order)


def grouped_figures(df: DataFrame, keys: Sequence[str], figures: list[Figure], probs: Sequence[float],
                    names: Sequence[str], value: str = "latency_ms") -> DataFrame:
    """Figures and exact percentiles per group, keys expanded back to columns."""
    parts = {name: part for figure in figures for name, part in figure.parts().items()}
    found = sums_with_percentiles(df, keys, parts, value, probs, names)
    return found.select(*[F.col("_g")[k].alias(k) for k in keys], *[f.column() for f in figures], *names)


def fleet_overview(conformed: DataFrame) -> DataFrame:
    """Headline row: volume, tokens, spend, latency, failure rates, tenants, models.

    Tenants and models are counted over their distinct pairs, which are
    combined map-side, so no task holds all names.
    """
    pairs = conformed.select("tenant", "model").distinct()
    names = pairs.agg(F.count_distinct("tenant").alias("tenants"), F.count_distinct("model").alias("models"))
    out = grouped_figures(conformed, [], [
        count_rows("total_traces"), total("total_tokens", "total_tokens"), total("cost_usd", "total_cost"),
        mean("latency_ms", "avg_latency"), *rate_figures(),
    ], (0.5, 0.99), ("p50_latency", "p99_latency"))
    return out.crossJoin(names).select("total_traces", "total_tokens", "total_cost", "avg_latency", "p50_latency",
                      "p99_latency", "error_rate", "timeout_rate", "halluc_rate", "tenants", "models")


def by_model(conformed: DataFrame) -> DataFrame:
    """Per model: traces, tokens, spend, cost per 1k traces, percentiles, rates."""
    out = grouped_figures(conformed, ["model"], [
        count_rows("traces"), total("total_tokens", "tokens"), total("cost_usd", "cost_usd"),
        mean("cost_usd", "cost_per_1k_traces", 1000.0), *rate_figures(),
    ], P50_P90_P99, ("p50_ms", "p90_ms", "p99_ms"))
    out = out.select("model", "traces", "tokens", "cost_usd", "cost_per_1k_traces", "p50_ms", "p90_ms",
                      "p99_ms", "error_rate", "timeout_rate", "halluc_rate")
    return sorted_report(out, F.col("cost_usd").desc_nulls_last(), F.col("model").asc_nulls_last())


def by_day(conformed: DataFrame) -> DataFrame:
    """Daily series of volume, spend, tokens, latency percentiles and rates."""
    out = grouped_figures(conformed, ["date"], [
        count_rows("traces"), total("cost_usd", "cost_usd"), total("total_tokens", "tokens"), *rate_figures(),
    ], P50_P90_P99, ("p50_ms", "p90_ms", "p99_ms"))
    return sorted_report(out.select("date", "traces", "cost_usd", "tokens", "p50_ms", "p90_ms", "p99_ms",
                                    "error_rate", "timeout_rate", "halluc_rate"), "date")


def by_tenant(conformed: DataFrame) -> DataFrame:
    """Chargeback per tenant, null tenant as its own row, dearest first.

    One tenant may carry a large share of rows: the additive figures are
    combined map-side, and the percentile never gathers a tenant in one task.
    """
    out = grouped_figures(conformed, ["tenant"], [
        count_rows("traces"), total("cost_usd", "cost_usd"), total("total_tokens", "tokens"),
        mean("is_hallucination", "halluc_rate"),
    ], (0.99,), ("p99_ms",))
    return sorted_report(out.select("tenant", "traces", "cost_usd", "tokens", "p99_ms", "halluc_rate"),
                         F.col("cost_usd").desc_nulls_last(), F.col("tenant").asc_nulls_first())


def by_model_day(conformed: DataFrame) -> DataFrame:
    """Latency percentiles per (date, model)."""
    out = grouped_figures(conformed, ["date", "model"], [count_rows("traces")],
                   P50_P90_P99, ("p50_ms", "p90_ms", "p99_ms"))
    return sorted_report(out.select("date", "model", "traces", "p50_ms", "p90_ms", "p99_ms"), "date", "model")


def requests_per_minute(conformed: DataFrame) -> DataFrame:
    """Traces per minute of ts, for minutes with traffic only.

    ``window`` keeps the zone-less timestamp type, unlike ``date_trunc``.
    """
    return (conformed.groupBy(F.window("ts", "1 minute").start.alias("minute"))
            .agg(F.count(F.lit(1)).alias("rpm")))


def throughput(per_minute: DataFrame) -> DataFrame:
    """Median, 95th percentile and peak of requests per busy minute."""
    rpm = per_minute.select(F.col("rpm").cast("double").alias("rpm"))
    return grouped_figures(rpm, [], [], (0.5, 0.95, 1.0), ("median_rpm", "p95_rpm", "peak_rpm"), value="rpm") \
        .withColumn("peak_rpm", F.col("peak_rpm").cast("long"))


def latency_bands(conformed: DataFrame, model: str) -> DataFrame:
    """Daily fleet p50, p90, p99 in seconds next to one model's daily p99."""
    fleet = grouped_figures(conformed, ["date"], [], P50_P90_P99,
                            ("p50", "p90", "p99"))
    one = exact_percentiles(conformed.where(F.col("model") == F.lit(model)), ["date"], "latency_ms",
                            (0.99,), ("model_p99",))
    one = one.select(F.col("_g")["date"].alias("date"), "model_p99")
    return sorted_report(fleet.join(one, "date", "left")
                         .select("date", (F.col("p50") / 1000.0).alias("p50_s"), (F.col("p90") / 1000.0).alias("p90_s"),
                                 (F.col("p99") / 1000.0).alias("p99_s"),
                                 (F.col("model_p99") / 1000.0).alias("model_p99_s")), "date")


def model_ranking(conformed: DataFrame, models: DataFrame) -> DataFrame:
    """Rank listed models by spend and by tokens; unlisted traffic is left out.

    ``models`` has one column ``model``.  The ranking windows run over the
    listed models only, a list of the size of the price book.
    """
    listed = models.select("model").distinct()
    traffic = (conformed.join(listed, "model", "left_semi").groupBy("model")
               .agg(F.count(F.lit(1)).alias("traces"), F.sum("cost_usd").alias("cost_usd"),
                    F.sum("total_tokens").cast("long").alias("tokens")))
    t = listed.join(traffic, "model", "left")
    spend = Window.orderBy(F.col("cost_usd").desc_nulls_last(), F.col("model"))
    tokens = Window.orderBy(F.col("tokens").desc_nulls_last(), F.col("model"))
    return t.select("model", "traces", "cost_usd", "tokens",
                    F.row_number().over(spend).alias("spend_rank"),
                    F.row_number().over(tokens).alias("token_rank"))


def regime_comparison(conformed: DataFrame) -> DataFrame:
    """Hallucination and error rate before and after the cutover."""
    return sorted_report(conformed.groupBy("regime")
                         .agg(F.count(F.lit(1)).alias("traces"), _rate("is_hallucination").alias("halluc_rate"),
                              _rate("is_error").alias("error_rate")), "regime")


def tail_latency_regression(conformed: DataFrame, factor: float = 1.4) -> DataFrame:
    """Per model, p99 of ok calls before and after the cutover and a regression flag."""
    ok = conformed.where(F.col("status") == "ok")
    models = ok.groupBy(group_key(["model"]).alias("_g")).agg(F.count(F.lit(1)).alias("_n"))
    per = exact_percentiles(ok, ["model", "regime"], "latency_ms", (0.99,), ("p99",))
    per = per.select(F.struct(F.col("_g")["model"].alias("model")).alias("_g"),
                     F.col("_g")["regime"].alias("regime"), "p99")
    wide = per.groupBy("_g").agg(
        F.max(F.when(F.col("regime") == "baseline", F.col("p99"))).alias("p99_baseline"),
        F.max(F.when(F.col("regime") == "drift", F.col("p99"))).alias("p99_drift"))
    out = models.join(wide, "_g", "left")
    ratio = F.when(F.col("p99_baseline") != 0, F.col("p99_drift") / F.col("p99_baseline"))
    return sorted_report(out.select(F.col("_g")["model"].alias("model"), "p99_baseline", "p99_drift")
                         .withColumn("ratio", ratio)
                         .withColumn("regressed", F.coalesce(F.col("ratio") > F.lit(factor), F.lit(False))), "model")


def approx_latency_by_model(conformed: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per-model latency percentiles with rank error well under 1% of the count.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    across partitions, so it fits tables of any size in one pass.
    """
    return (conformed.groupBy("model")
            .agg(F.count(F.lit(1)).alias("traces"),
                 F.percentile_approx("latency_ms", list(P50_P90_P99), accuracy).alias("_q"))
            .select("model", "traces", F.col("_q")[0].alias("p50_ms"), F.col("_q")[1].alias("p90_ms"),
                    F.col("_q")[2].alias("p99_ms")))


def approx_fleet_overview(conformed: DataFrame, accuracy: int = 10000, rsd: float = 0.01) -> DataFrame:
    """Fleet headline row from one pass of bounded-memory sketches."""
    return conformed.agg(
        F.count(F.lit(1)).alias("total_traces"),
        F.sum("total_tokens").cast("long").alias("total_tokens"),
        F.sum("cost_usd").alias("total_cost"),
        F.percentile_approx("latency_ms", [0.5, 0.99], accuracy).alias("_q"),
        *_rates(),
        F.approx_count_distinct("tenant", rsd).alias("tenants"),
        F.approx_count_distinct("model", rsd).alias("models"),
    ).select("total_traces", "total_tokens", "total_cost", F.col("_q")[0].alias("p50_latency"),
             F.col("_q")[1].alias("p99_latency"), "error_rate", "timeout_rate", "halluc_rate",
             "tenants", "models")


def latency_slo_breaches(conformed: DataFrame, slo_ms: float = 2000.0) -> DataFrame:
    """Per (date, model): ok calls, those slower than the objective, and their share.

    The share is over ok calls with a measured latency; failed calls are left
    out because their latency says nothing about serving speed.
    """
    ok = conformed.where((F.col("status") == "ok") & F.col("latency_ms").isNotNull())
    out = (ok.groupBy("date", "model")
           .agg(F.count(F.lit(1)).alias("ok_traces"),
                F.count_if(F.col("latency_ms") > F.lit(float(slo_ms))).alias("breaches"))
           .withColumn("breach_rate", F.col("breaches") / F.col("ok_traces")))
    return sorted_report(out, "date", "model")


def rollout_impact(conformed: DataFrame, flag: str = "is_hallucination") -> DataFrame:
    """Per (model, topic): how shifted traffic and worse answers each moved the fleet's rate of ``flag``.

    ``mix_effect`` is what the pair's changed share of the traffic adds to the
    fleet rate, ``rate_effect`` what its own changed rate adds; over all rows they
    sum to the rate after the cutover less the rate before.  A pair without
    traces on one side counts there with its rate of the other side.  Both
    effects are null when all traces lie on one side of the cutover.
    """
    before, after, hit = F.col("regime") == "baseline", F.col("regime") == "drift", F.col(flag)
    pairs = conformed.groupBy("model", "topic").agg(
        F.count_if(before).alias("baseline_traces"), F.count_if(after).alias("drift_traces"),
        F.count_if(before & hit).alias("_hits0"), F.count_if(after & hit).alias("_hits1"))
    fleet = pairs.agg(*(F.sum(c).alias(f"_all_{c}") for c in ("baseline_traces", "drift_traces", "_hits0", "_hits1")))

    def ratio(part: str, whole: str) -> Column:
        return F.when(F.col(whole) > 0, F.col(part) / F.col(whole))

    share0, share1 = ratio("baseline_traces", "_all_baseline_traces"), ratio("drift_traces", "_all_drift_traces")
    level = (ratio("_all__hits0", "_all_baseline_traces") + ratio("_all__hits1", "_all_drift_traces")) / 2
    rate0, rate1 = F.coalesce("baseline_rate", "drift_rate"), F.coalesce("drift_rate", "baseline_rate")
    out = (pairs.crossJoin(fleet)  # one row
           .withColumn("baseline_rate", ratio("_hits0", "baseline_traces"))
           .withColumn("drift_rate", ratio("_hits1", "drift_traces")))
    return sorted_report(out.select(
        "model", "topic", "baseline_traces", "drift_traces", "baseline_rate", "drift_rate",
        ((share1 - share0) * ((rate0 + rate1) / 2 - level)).alias("mix_effect"),
        ((rate1 - rate0) * (share0 + share1) / 2).alias("rate_effect")), "model", "topic")
