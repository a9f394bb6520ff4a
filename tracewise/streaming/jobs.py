"""Streaming jobs over a data root: the delivery log is read as a stream.

Each job runs its stream until every present file is processed and returns
its result table read back.  In production the same functions run with
``available_now=False`` against a landing folder that keeps receiving files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracewise.operators import analytics as A
from tracewise.operators import detector as H
from tracewise.operators import drift as D
from tracewise.plans.snapshot import conformed_snapshot
from tracewise.sources import tables
from tracewise.sources.trace_table import read_trace_table
from tracewise.streaming.traces import run_trace_stream, stream_folders, table_source

# Sketch accuracy of the hourly cube's latency percentiles (rank error ~1/accuracy).
CUBE_ACCURACY = 10000


def stream_ingest_traces_job(spark: SparkSession, root: str, cutover=None, folder: str | None = None) -> DataFrame:
    """Keep the trace table current from the delivery stream."""
    table, ckpt, _ = stream_folders(spark, "stream-ingest", folder)
    run_trace_stream(spark, table_source(root), table, ckpt, cutover)
    return read_trace_table(spark, table)


def minute_view(rows: DataFrame) -> DataFrame:
    """Requests per minute of the given days, with the day as partition column."""
    return A.requests_per_minute(rows).withColumn("date", F.to_date("minute"))


def stream_requests_per_minute_job(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Requests per busy minute, refreshed for every day a batch touches."""
    table, ckpt, view = stream_folders(spark, "stream-rpm", folder)
    run_trace_stream(spark, table_source(root), table, ckpt, views={view: minute_view})
    return spark.read.parquet(view).select("minute", "rpm")


def hourly_cube_view(rows: DataFrame, accuracy: int = CUBE_ACCURACY) -> DataFrame:
    """Per (hour, model, tenant): exact counts and sums, sketched latency percentiles."""
    hour = F.window("ts", "1 hour").start
    return (rows.groupBy(hour.alias("hour"), "model", "tenant")
            .agg(F.count(F.lit(1)).alias("traces"), F.sum("total_tokens").cast("long").alias("tokens"),
                 F.sum("cost_usd").alias("cost_usd"), F.count_if("is_error").alias("errors"),
                 F.count_if("is_timeout").alias("timeouts"), F.count_if("is_hallucination").alias("hallucinations"),
                 F.percentile_approx("latency_ms", [0.5, 0.99], accuracy).alias("_q"))
            .select("hour", "model", "tenant", "traces", "tokens", "cost_usd", "errors", "timeouts",
                    "hallucinations", F.col("_q")[0].alias("p50_ms"), F.col("_q")[1].alias("p99_ms"),
                    F.to_date("hour").alias("date")))


def stream_hourly_rollup_job(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Hourly cube per model and tenant, kept current at ingest."""
    table, ckpt, view = stream_folders(spark, "stream-cube", folder)
    run_trace_stream(spark, table_source(root), table, ckpt, views={view: hourly_cube_view})
    return spark.read.parquet(view).drop("date")


def score_view(hedge_terms: DataFrame, threshold: float):
    """View of the heuristic score and flag of every trace that is ok."""
    def scored(rows: DataFrame) -> DataFrame:
        scores = H.heuristic_score(rows, hedge_terms).select("trace_id", "score")
        return (rows.select("trace_id", "ts", "model", "tenant", "date").join(scores, "trace_id")
                .withColumn("flagged", F.col("score") >= F.lit(float(threshold))))
    return scored


def stream_score_traces_job(spark: SparkSession, root: str, threshold: float = 1.0, folder: str | None = None) -> DataFrame:
    """Heuristic score and flag of every trace whose latest delivery is ok."""
    table, ckpt, view = stream_folders(spark, "stream-score", folder)
    scored = score_view(tables.read_hedge_terms(spark, root), threshold)
    run_trace_stream(spark, table_source(root), table, ckpt, views={view: scored})
    return spark.read.parquet(view).select("trace_id", "ts", "model", "tenant", "score", "flagged")


def stream_drift_scoring_job(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Daily drift figures from a frozen baseline text model applied at ingest.

    The baseline state (IDF table, leading vector, decile edges and baseline
    shares) is fitted once on the conformed table and saved before the stream
    starts; a restart in the same ``folder`` loads it.  Every batch then refreshes
    the per-day bin counts of the days it touched.
    """
    table, ckpt, view = stream_folders(spark, "stream-drift", folder)
    model = f"{ckpt}-state/model"
    state = D.load_frozen_model(spark, model)
    if state is None:
        D.save_frozen_model(D.fit_frozen_text_model(conformed_snapshot(spark, root), "response"), model)
        state = D.load_frozen_model(spark, model)
    run_trace_stream(spark, table_source(root), table, ckpt, views={view: lambda rows: D.frozen_day_counts(rows, state)})
    return D.frozen_timeline(spark.read.parquet(view), state)
