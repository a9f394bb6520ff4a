"""Merges, streams and audits on small hand-made deliveries."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import DAY0, raw_rows
from tracewise.operators import metrics as M
from tracewise.operators.audit import integrity_audit
from tracewise.operators.ingest import conform_traces
from tracewise.plans import headline
from tracewise.sources import tables
from tracewise.sources import trace_table as T
from tracewise.sources.schema import RAW_COLUMNS
from tracewise.streaming import jobs, traces

DAY = dt.timedelta(days=1)
CUT = "2025-03-01"


def delivered(spark, trace_id, day, after, **more):
    ts = DAY0 + day * DAY
    return raw_rows(spark, [{"trace_id": trace_id, "ts": ts, "ingested_at": ts + dt.timedelta(hours=after), **more}])


def conformed(df):
    return conform_traces(df, CUT, keep_version=True)


@pytest.fixture
def table(spark, tmp_path):
    rows = delivered(spark, 1, 0, 1).union(delivered(spark, 2, 1, 1)).union(delivered(spark, 3, 2, 1))
    T.write_trace_table(conformed(rows), f"{tmp_path}/t")
    return f"{tmp_path}/t"


@pytest.mark.parametrize("merge", [T.upsert_traces, T.replace_days])
def test_a_trace_leaves_a_day_that_holds_nothing_else(spark, table, merge):
    moved = delivered(spark, 2, 3, 2)
    for _ in range(2):
        got = {(r.trace_id, r.date) for r in merge(spark, table, conformed(moved)).collect()}
        assert got == {(1, DAY0.date()), (2, (DAY0 + 3 * DAY).date()), (3, (DAY0 + 2 * DAY).date())}


def test_a_newer_delivery_counts_even_if_nothing_else_differs(spark, table):
    for after, latency in ((5, 100.0), (3, 99.0)):
        T.merge_into(spark, table, conformed(delivered(spark, 1, 0, after, latency_ms=latency)))
    assert T.read_trace_table(spark, table).where("trace_id = 1").first().latency_ms == 100.0


def test_finding_changed_rows_reads_no_text(spark, table):
    found = T.stored_versions(T.read_trace_table(spark, table, with_version=True), conformed(delivered(spark, 1, 0, 5)))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    scan = [line for line in plan.splitlines() if "Relation" in line and "parquet" in line]
    assert scan and "prompt" not in found._jdf.queryExecution().executedPlan().toString().split("ReadSchema")[1]


def test_stream_stopped_after_the_merge_refreshes_its_view(spark, tmp_path, monkeypatch):
    """The second batch moves a trace, brings an earlier first day, and stops before its views are written."""
    source, table, checkpoint, view = (f"{tmp_path}/{n}" for n in ("in", "t", "c", "v"))
    delivered(spark, 1, 41, 1).union(delivered(spark, 2, 45, 1)).coalesce(1).write.parquet(source)
    run = lambda: traces.run_trace_stream(spark, source, table, checkpoint, views={view: jobs.hourly_cube_view})
    run()
    delivered(spark, 1, 46, 30).union(delivered(spark, 3, 0, 900)).coalesce(1).write.mode("append").parquet(source)
    refresh = traces.refresh_view

    def stop(*args):
        raise RuntimeError("stopped")

    monkeypatch.setattr(traces, "refresh_view", stop)
    with pytest.raises(Exception, match="stopped"):
        run()
    monkeypatch.setattr(traces, "refresh_view", refresh)
    run()
    batch = conform_traces(spark.read.parquet(source).select(*RAW_COLUMNS))
    shown = ("trace_id", "date", "regime")
    assert {tuple(r) for r in T.read_trace_table(spark, table).select(*shown).collect()} == {tuple(r) for r in batch.select(*shown).collect()}
    hours = lambda df: {(r.hour, r.traces, r.tokens) for r in df.collect()}
    assert hours(spark.read.parquet(view)) == hours(jobs.hourly_cube_view(batch))


def test_audit_names_missing_columns(spark, tmp_path):
    delivered(spark, 1, 0, 1).drop("topic", "user_id").write.parquet(f"{tmp_path}/traces.parquet")
    raw = tables.read_traces(spark, str(tmp_path))
    row = integrity_audit(raw, conform_traces(raw), tables.stored_columns(spark, str(tmp_path), "traces")).first()
    assert row.missing_columns == ["topic", "user_id"] and not row.passed


def test_scan_opens_no_file_of_other_days(spark, tmp_path):
    delivered(spark, 1, 0, 1).withColumn("date", F.to_date("ts")).write.partitionBy("date").parquet(f"{tmp_path}/days")
    (tmp_path / "days" / "date=2024-01-01").mkdir()
    (tmp_path / "days" / "date=2024-01-01" / "broken.parquet").write_bytes(b"this is no table")
    assert tables.scan_trace_files(spark, [f"{tmp_path}/days"], DAY0.date(), DAY0.date()).count() == 1


def test_auc_of_very_many_rows(spark):
    counts = spark.createDataFrame([(0.9, 5_000_000_000, 0), (0.1, 0, 5_000_000_000)], "t double, pos long, neg long")
    assert M.roc_auc(counts).first().auc == 1.0


def test_exported_text_and_types_come_back(spark, tmp_path):
    table = spark.createDataFrame([(" acme ", 5, dt.date(2025, 1, 2), None), (None, None, None, 1.5)], "tenant string, traces long, date date, x double")
    results = {n: table for n in headline.CSV_ARTIFACTS} | {n: table.limit(1) for n in headline.JSON_ARTIFACTS}
    headline.export_results(results, str(tmp_path))
    loaded = headline.load_results(spark, str(tmp_path))
    for name, frame in results.items():
        assert loaded[name].schema == frame.schema and set(loaded[name].collect()) == set(frame.collect())


def test_new_traces_are_merged_without_joining_their_texts(spark, table, monkeypatch):
    joined, stage = [], T.Scratch.stage

    def watched(self, df, name):
        plan = df._jdf.queryExecution().analyzed().toString()
        if "response" in df.columns and "Join" in plan and any("-updates/" in f for f in df.inputFiles()):
            joined.append(name)
        return stage(self, df, name)

    monkeypatch.setattr(T.Scratch, "stage", watched)
    new = delivered(spark, 4, 0, 1).union(delivered(spark, 5, 4, 1))
    assert len(T.merge_into(spark, table, conformed(new))) == 2 and joined == []
    assert {r.trace_id for r in T.read_trace_table(spark, table).collect()} == {1, 2, 3, 4, 5}


@pytest.mark.parametrize("fresh", [(1, 2, 3), (1, 2), (3,), ()])
def test_only_newer_deliveries_replace_stored_ones(spark, table, fresh):
    """Deliveries of all, most, few or none of the stored traces are newer; one without an id never gets in."""
    updates = delivered(spark, None, 0, 9, topic="late")
    for i in (1, 2, 3):
        updates = updates.union(delivered(spark, i, i - 1, 9 if i in fresh else 0, topic="late"))
    T.merge_into(spark, table, conformed(updates))
    assert sorted((r.trace_id, r.topic) for r in T.read_trace_table(spark, table).collect()) == \
        [(i, "late" if i in fresh else "x") for i in (1, 2, 3)]
