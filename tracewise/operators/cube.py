"""An hourly cube of the trace table, and dashboard reports that read nothing else.

Counts and sums add up over hours, models and tenants.  Latencies are kept as KLL
sketches, which merge: a day's percentile from its hours' sketches is as close in rank as
one from the traces themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Size parameter of the latency sketches; ranks are off by about 0.4 % at most with 99 % confidence.
SKETCH_SIZE = 800
SUMS = ("traces", "tokens", "cost_usd", "errors", "timeouts", "hallucinations")
PERCENTILES = (("p50_ms", 0.5), ("p90_ms", 0.9), ("p99_ms", 0.99))
#: Each report's name and the columns it groups by.
REPORTS = (("fleet", ()), ("date", ("date",)), ("model", ("model",)), ("tenant", ("tenant",)), ("date_model", ("date", "model")))


def hourly_cube(conformed: DataFrame, sketch_size: int = SKETCH_SIZE) -> DataFrame:
    """One row per date, hour, model and tenant with traces."""
    latency = F.when(~F.isnan("latency_ms"), F.col("latency_ms"))
    return conformed.groupBy("date", F.hour("ts").alias("hour"), "model", "tenant").agg(
        F.count(F.lit(1)).alias("traces"), F.sum("total_tokens").cast("long").alias("tokens"), F.sum("cost_usd").alias("cost_usd"),
        F.count_if("is_error").alias("errors"), F.count_if("is_timeout").alias("timeouts"), F.count_if("is_hallucination").alias("hallucinations"),
        F.count(latency).alias("latencies"), F.kll_sketch_agg_double(latency, sketch_size).alias("latency_sketch"))


def cube_reports(cube: DataFrame, sketch_size: int = SKETCH_SIZE) -> DataFrame:
    """Volume, spend, rates and latency percentiles of the fleet and per date, model, tenant, and date and model.

    Columns that a report does not group by are null; a null tenant is a group of its own.
    """
    merged = F.kll_merge_agg_double(F.when(F.col("latencies") > 0, F.col("latency_sketch")), sketch_size)
    reports = []
    for name, keys in REPORTS:
        sums = cube.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in SUMS], F.sum("latencies").alias("latencies"), merged.alias("sketch"))
        reports.append(sums.where("traces > 0").select(
            F.lit(name).alias("report"), *[(F.col(k) if k in keys else F.lit(None)).cast(t).alias(k) for k, t in (("date", "date"), ("model", "string"), ("tenant", "string"))],
            "traces", "tokens", "cost_usd", *[(F.col(c) / F.col("traces")).alias(r) for c, r in (("errors", "error_rate"), ("timeouts", "timeout_rate"), ("hallucinations", "halluc_rate"))],
            *[F.when(F.col("latencies") > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(p))).alias(n) for n, p in PERCENTILES]))
    out = reports[0]
    for report in reports[1:]:
        out = out.unionByName(report)
    return out
