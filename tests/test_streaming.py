"""Streams over deliveries arriving as files, stopped and restarted part-way."""

from __future__ import annotations

import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import assert_frames_match
from tracewise.operators import analytics as A
from tracewise.plans import storage
from tracewise.sources import tables
from tracewise.sources.trace_table import read_trace_table
from tracewise.streaming import jobs
from tracewise.streaming.traces import run_trace_stream


def _landing(spark, root, parts):
    """Split the delivery log by arrival time into ``parts`` files, in order."""
    raw = tables.read_traces(spark, root)
    ordered = raw.withColumn("_part", F.ntile(parts).over(Window.orderBy("ingested_at", "trace_id")))
    folders = []
    for p in range(1, parts + 1):
        d = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        ordered.where(F.col("_part") == p).drop("_part").coalesce(1).write.mode("overwrite").parquet(f"{d}/f")
        folders.append(f"{d}/f")
    return folders


def test_stream_restart_equals_batch(spark, data_dir):
    root = f"{data_dir}/odd"
    parts = _landing(spark, root, 3)
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, table, ckpt = f"{base}/landing", f"{base}/table", f"{base}/ckpt"
    cut = storage.first_day_cutover(spark, root)
    views = {f"{base}/rpm": jobs.minute_view}
    for i, part in enumerate(parts):
        spark.read.parquet(part).write.mode("append").parquet(landing)
        run_trace_stream(spark, landing, table, ckpt, cut, views=views)
        if i == 0:
            run_trace_stream(spark, landing, table, ckpt, cut, views=views)
    got = read_trace_table(spark, table).toPandas()
    want = storage.ingest_traces(spark, root, f"{base}/batch", cut).toPandas()
    assert_frames_match(got, want, ["trace_id"])
    rpm = spark.read.parquet(f"{base}/rpm").select("minute", "rpm").toPandas()
    want_rpm = A.requests_per_minute(read_trace_table(spark, f"{base}/batch")).toPandas()
    assert_frames_match(rpm, want_rpm, ["minute"])
