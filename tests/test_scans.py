"""Reports with percentiles: two scans, and the same figures as NumPy."""

from __future__ import annotations

import math

import numpy as np
import pytest

from helpers import conformed_rows
from tracewise.functions.stats import sums_with_percentiles
from tracewise.operators import analytics as A
from pyspark.sql import functions as F


@pytest.mark.parametrize("report", [A.by_model, A.by_day, A.by_tenant])
def test_a_report_scans_its_table_twice(spark, tmp_path, report):
    conformed_rows(spark, [{"model": f"m{i % 3}"} for i in range(9)]).write.parquet(f"{tmp_path}/t")
    plan = report(spark.read.parquet(f"{tmp_path}/t"))._jdf.queryExecution().optimizedPlan().toString()
    assert sum("parquet" in line for line in plan.splitlines() if "Relation" in line) == 2


def test_sums_and_percentiles_equal_numpy(spark):
    rng = np.random.default_rng(4)
    values = [*rng.lognormal(5, 2, 400), *(-rng.lognormal(1, 1, 50)), *[7.0] * 60, 0.0, -0.0, *[None] * 30]
    groups = [*rng.choice(["a", "b", None], len(values)), "only nulls", "one"]
    values = [None if v is None else float(v) for v in values] + [None, 3.5]
    rows = [(None if g is None else str(g), v, i) for i, (g, v) in enumerate(zip(groups, values))]
    df = spark.createDataFrame(rows, "g string, v double, i long").repartition(5)
    probs, names = (0.0, 0.25, 0.5, 0.99, 1.0), ("q0", "q1", "q2", "q3", "q4")
    got = {r["_g"]["g"]: r for r in sums_with_percentiles(df, ["g"], {"n": F.count(F.lit(1)), "s": F.sum("i")}, "v", probs, names).collect()}
    assert set(got) == {r[0] for r in rows}
    for g, row in got.items():
        own = [r for r in rows if r[0] == g]
        assert (row["n"], row["s"]) == (len(own), sum(r[2] for r in own))
        some = [r[1] for r in own if r[1] is not None]
        for p, name in zip(probs, names):
            assert row[name] is None if not some else math.isclose(row[name], np.quantile(some, p), rel_tol=1e-12, abs_tol=1e-12)
