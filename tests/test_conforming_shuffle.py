"""Conforming sends deliveries to their traces before it sorts anything."""

from __future__ import annotations

from helpers import raw_rows
from tracewise.operators.ingest import dedup_traces


def test_deliveries_are_not_sorted_before_the_shuffle(spark):
    raw = raw_rows(spark, [{"trace_id": 1}, {"trace_id": 1}, {"trace_id": 2}])
    result = dedup_traces(raw)
    plan = result._jdf.queryExecution().executedPlan().toString()
    before_shuffle = plan[plan.rindex("Exchange"):]
    assert plan.count("Exchange") == 1 and "Sort" not in before_shuffle and "WindowGroupLimit" not in before_shuffle
    assert sorted((r.trace_id, r.ts.minute) for r in result.collect()) == [(1, 1), (2, 2)]
