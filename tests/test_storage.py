"""The stored trace table: layout, replacement, merges and the size report."""

from __future__ import annotations

import glob
import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tracewise.plans import storage
from tracewise.plans.snapshot import conformed_snapshot
from tracewise.sources import tables
from tracewise.sources import trace_table as T


def _files(path):
    return sorted(glob.glob(f"{path}/date=*/*.parquet"))


def test_written_layout(spark, data_dir):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t"
    got = storage.write_traces_job(spark, f"{data_dir}/sf0.001", out)
    days = {r.date for r in got.select("date").distinct().collect()}
    folders = sorted(os.path.basename(p) for p in glob.glob(f"{out}/date=*"))
    assert folders == sorted(f"date={d.isoformat()}" for d in days)
    for f in _files(out):
        meta = pq.ParquetFile(f)
        assert meta.metadata.row_group(0).column(0).compression == "ZSTD"
        ts = meta.read(columns=["ts"]).column("ts")
        assert str(ts.type) == "timestamp[us]"
        values = ts.to_pylist()
        assert values == sorted(values)
    n = got.count()
    assert n == conformed_snapshot(spark, f"{data_dir}/sf0.001").count()
    again = storage.write_traces_job(spark, f"{data_dir}/sf0.001", out)
    assert again.count() == n


def test_summary_counts_file_bytes(spark, data_dir):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t"
    row = storage.dataset_summary_job(spark, f"{data_dir}/sf0.001", out).first()
    assert row.bytes == sum(os.path.getsize(f) for f in _files(out))
    assert row.days == row.partitions == len(glob.glob(f"{out}/date=*"))
    assert row.gb == row.bytes / 1e9


def test_replace_days_touches_only_resent_days(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t"
    cut = storage.first_day_cutover(spark, root)
    storage.ingest_traces(spark, root, out, cut)
    resent = {r.date.isoformat() for r in storage.conformed_resends(spark, root, cut).select("date").distinct().collect()}
    before = {f: os.path.getmtime(f) for f in _files(out) if f.split("date=")[1][:10] not in resent}
    first = T.replace_days(spark, out, storage.conformed_resends(spark, root, cut))
    n = first.count()
    after = {f: os.path.getmtime(f) for f in _files(out) if f.split("date=")[1][:10] not in resent}
    assert before == after
    second = T.replace_days(spark, out, storage.conformed_resends(spark, root, cut))
    assert second.count() == n


def test_upsert_is_idempotent(spark, data_dir):
    root = f"{data_dir}/odd"
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t"
    cut = storage.first_day_cutover(spark, root)
    storage.ingest_traces(spark, root, out, cut)
    changed = T.merge_into(spark, out, storage.conformed_resends(spark, root, cut))
    assert changed
    files = {f: os.path.getmtime(f) for f in _files(out)}
    assert T.merge_into(spark, out, storage.conformed_resends(spark, root, cut)) == []
    assert files == {f: os.path.getmtime(f) for f in _files(out)}


def test_tenant_filter_reads_one_bucket(spark, data_dir):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t"
    df = storage.write_traces_by_tenant_job(spark, f"{data_dir}/sf0.001", 8, out)
    per = df.groupBy("tenant").agg(F.countDistinct("tenant_bucket").alias("b")).collect()
    assert all(r.b == 1 for r in per)
    tenant = df.where(F.col("tenant").isNotNull()).select("tenant").first()[0]
    one = T.read_by_tenant(spark, out, 8, tenant)
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "tenant_bucket" in plan.split("PartitionFilters")[1][:200]
    assert one.count() == df.where(F.col("tenant") == tenant).count()


def test_scan_bounds_prune(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    df = tables.scan_traces(spark, root, "2025-11-15", "2025-11-16")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "ts" in plan.split("PushedFilters")[1][:300]
    days = {r.d for r in df.select(F.to_date("ts").alias("d")).distinct().collect()}
    assert {d.isoformat() for d in days} <= {"2025-11-15", "2025-11-16"}
    assert df.where(F.col("export_batch").isNotNull()).count() > 0
    full = tables.scan_traces(spark, root)
    assert full.count() == tables.read_traces(spark, root).count() + tables.read_resends(spark, root).count()
