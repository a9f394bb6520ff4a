"""The trace index, the hourly cube and calls in flight, on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import numpy as np
import pytest

from helpers import DAY0, conformed_rows, raw_rows
from tracewise.operators import cube
from tracewise.operators.concurrency import peak_concurrency
from tracewise.operators.ingest import conform_traces
from tracewise.plans import storage
from tracewise.sources import trace_table as T
from tracewise.sources.trace_index import TraceIndex, lookup_traces

DAY = dt.timedelta(days=1)


class Stopped(Exception):
    """Raised by the tests in place of a lost driver."""


def rows_on(spark, places, **more):
    rows = [{"trace_id": i, "ts": DAY0 + d * DAY, "ingested_at": DAY0 + (d + late) * DAY, **more} for i, d, late in places]
    return conform_traces(raw_rows(spark, rows), "2025-03-01", keep_version=True)


@pytest.fixture
def indexed(spark, tmp_path):
    table = f"{tmp_path}/t"
    T.write_trace_table(rows_on(spark, [(i, i % 5, 0) for i in range(1, 21)]), table)
    return table, TraceIndex(spark, f"{tmp_path}/index", table, parts=4).build()


def looked_up(spark, index, ids):
    rows = lookup_traces(index, spark.createDataFrame([(i,) for i in ids], "trace_id long")).collect()
    return {r.trace_id: r.date and (r.date - DAY0.date()).days for r in rows if r.found} | {r.trace_id: None for r in rows if not r.found}


def in_table(spark, table):
    rows = [(r.trace_id, (r.date - DAY0.date()).days) for r in T.read_trace_table(spark, table).collect()]
    assert len(rows) == len(dict(rows))
    return dict(rows)


def test_lookup_follows_merges_and_replaced_days(spark, indexed):
    table, index = indexed
    ids = [*range(1, 25), 3, None]
    assert looked_up(spark, index, ids) == {i: i % 5 if i <= 20 else None for i in range(1, 25)}
    T.upsert_traces(spark, table, rows_on(spark, [(2, 7, 1), (21, 1, 0), (4, 0, 1)]), index=index)  # two move, one is older than stored
    expected = {i: in_table(spark, table).get(i) for i in range(1, 25)}
    assert (expected[2], expected[21], expected[4]) == (7, 1, 4) and looked_up(spark, index, ids) == expected
    T.replace_days(spark, table, rows_on(spark, [(1, 1, 0), (3, 1, 0), (22, 1, 0)]), index)  # 6, 11, 16 and 21 go, 3 moves
    expected = {i: in_table(spark, table).get(i) for i in range(1, 25)}
    assert (expected[3], expected[6], expected[22]) == (1, None, 1) and looked_up(spark, index, ids) == expected
    settled = {tuple(r) for r in index.places(T.read_trace_table(spark, table)).select("trace_id", "date").collect()}
    assert settled == {(r.trace_id, r.date) for r in T.read_trace_table(spark, table).collect()}


@pytest.mark.parametrize("where", ["overwrite_days", "settle"])
def test_a_stopped_merge_leaves_a_usable_index(spark, indexed, monkeypatch, where):
    table, index = indexed

    def stop(*args, **kwargs):
        raise Stopped

    moved = rows_on(spark, [(2, 7, 3)])
    with monkeypatch.context() as patch:
        patch.setattr(T if where == "overwrite_days" else index, where, stop)
        with pytest.raises(Stopped):
            T.merge_into(spark, table, moved, index=index)
    assert looked_up(spark, index, [2]) == {2: 2 if where == "overwrite_days" else 7}
    T.merge_into(spark, table, rows_on(spark, [(2, 8, 1)]), index=index)  # delivered later than the stored row, earlier than the moved one
    assert in_table(spark, table)[2] == (8 if where == "overwrite_days" else 7)
    T.merge_into(spark, table, rows_on(spark, [(2, 9, 9)]), index=index)
    assert in_table(spark, table)[2] == 9 and looked_up(spark, index, [2]) == {2: 9}


def test_a_merge_reads_only_its_parts_of_the_index(spark, indexed):
    _, index = indexed
    plan = index.entries(spark.createDataFrame([(7,)], "trace_id long"))._jdf.queryExecution().executedPlan().toString()
    assert "part#" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_cube_reports_equal_the_traces(spark, tmp_path):
    rng = random.Random(5)
    table, path = f"{tmp_path}/t", f"{tmp_path}/cube"
    raw = [{"trace_id": i, "ts": DAY0 + dt.timedelta(minutes=rng.randrange(4000)), "model": rng.choice("ab"), "tenant": rng.choice(["x", None]),
            "latency_ms": rng.choice([None, rng.lognormvariate(5, 1)]), "is_error": rng.random() < 0.2, "cost_usd": rng.choice([None, 0.5])} for i in range(1500)]
    raw = [r | {"ingested_at": r["ts"]} for r in raw]
    T.write_trace_table(conform_traces(raw_rows(spark, raw), "2025-03-01", keep_version=True), table)
    cube.hourly_cube(T.read_trace_table(spark, table)).write.partitionBy("date").parquet(path)
    moved = [r | {"ts": DAY0 + 9 * DAY, "ingested_at": DAY0 + 9 * DAY} for r in raw[:300]]
    storage.merge_with_cube(spark, table, path, conform_traces(raw_rows(spark, moved), "2025-03-01", keep_version=True))
    rows = T.read_trace_table(spark, table).collect()
    groups = defaultdict(list)
    for r in rows:
        for key in (("fleet", None, None, None), ("date", r.date, None, None), ("model", None, r.model, None), ("tenant", None, None, r.tenant), ("date_model", r.date, r.model, None)):
            groups[key].append(r)
    got = cube.cube_reports(spark.read.parquet(path)).collect()
    assert {tuple(r[:4]) for r in got} == set(groups) and len(got) == len(groups)
    for r in got:
        own = groups[tuple(r[:4])]
        assert r.traces == len(own) and r.tokens == sum(t.total_tokens for t in own)
        assert np.isclose(r.error_rate, np.mean([t.is_error for t in own])) and np.isclose(r.cost_usd, sum(t.cost_usd or 0 for t in own))
        latencies = np.array([t.latency_ms for t in own if t.latency_ms is not None])
        for value, p in ((r.p50_ms, 0.5), (r.p90_ms, 0.9), (r.p99_ms, 0.99)):
            assert value in latencies and np.mean(latencies < value) <= p + 0.01 and np.mean(latencies <= value) >= p - 0.01


def test_peak_concurrency(spark):
    """Calls that touch, run past midnight, last for days, or have no usable latency."""
    rng = random.Random(6)
    rows = [{"ts": DAY0 + dt.timedelta(seconds=rng.randrange(200_000)), "model": rng.choice(["a", "b"]), "latency_ms": rng.choice([0.0, 0.0004, 1000.0, 3e6, 3.3e7])} for _ in range(300)]
    rows += [{"ts": DAY0, "latency_ms": v} for v in (None, float("nan"), float("inf"), -5.0, 1000.0)]
    rows += [{"ts": DAY0 + dt.timedelta(seconds=1), "latency_ms": 2.5e8}]
    calls = defaultdict(list)
    for r in rows:
        v = r["latency_ms"]
        if v is not None and 0 < v < float("inf") and int(v * 1000):
            for model in (r.get("model", "m"), None):
                calls[model].append((r["ts"], r["ts"] + dt.timedelta(microseconds=int(v * 1000))))
    expected = {}
    for model, own in calls.items():
        day = dt.datetime(2025, 1, 1)
        while day < max(e for _, e in own):
            cut = [(max(s, day), min(e, day + DAY)) for s, e in own if s < day + DAY and e > day]
            if cut:
                count = {s: sum(a <= s < b for a, b in cut) for s, _ in cut}
                at = min(count, key=lambda s: (-count[s], s))
                expected[day.date(), model] = count[at], at, sum((b - a).total_seconds() for a, b in cut) / 86400
            day += DAY
    got = {(r.date, r.model): (r.peak, r.peak_at, r.avg_in_flight) for r in peak_concurrency(conformed_rows(spark, rows)).collect()}
    assert set(got) == set(expected)
    for key, (peak, at, busy) in expected.items():
        assert got[key][:2] == (peak, at) and np.isclose(got[key][2], busy)
