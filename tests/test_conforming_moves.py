"""Conforming moves whole rows only for traces that were delivered repeatedly."""

from __future__ import annotations

import datetime as dt

import pytest

from helpers import DAY0, raw_rows
from tracewise.operators.ingest import conform_for_storage, latest_delivery, latest_rows


def deliveries(spark):
    late = {"trace_id": 2, "ingested_at": DAY0 + dt.timedelta(days=2), "latency_ms": 7.0}
    return raw_rows(spark, [{"trace_id": 1}, {"trace_id": 2}, late, late, {"trace_id": 3}, {"trace_id": None}, {"trace_id": None}])


@pytest.mark.parametrize("most_repeated", [0, 10])
def test_the_latest_delivery_of_every_trace_stays(spark, most_repeated):
    raw = deliveries(spark)
    rows = latest_rows(raw, most_repeated).collect()
    assert sorted(rows, key=str) == sorted(latest_delivery(raw).collect(), key=str)
    assert {r.trace_id: r.latency_ms for r in rows} == {1: 100.0, 2: 7.0, 3: 100.0, None: 100.0} and len(rows) == 4


def test_rows_of_traces_delivered_once_are_not_shuffled(spark, tmp_path):
    deliveries(spark).write.parquet(f"{tmp_path}/raw")
    plan = conform_for_storage(spark.read.parquet(f"{tmp_path}/raw"), "2025-03-01")._jdf.queryExecution().executedPlan().toString()
    once = plan[plan.index("LeftAnti"):plan.index("LeftSemi")]
    assert "hashpartitioning" not in once[:once.index("Window")] and "BroadcastHashJoin" in plan
