"""Shared fixtures: one local Spark session and the test data folders.

The folder holding sf0.001, sf0.01, sf0.1 and odd comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest

from tracewise.session import get_session

TABLES = ("traces", "trace_resends", "model_prices", "hedge_terms")


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = get_session("local[*]", "tracewise-tests", shuffle_partitions=8, driver_memory="6g")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
    return con


def _norm(v):
    if v is None:
        return None
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)) and getattr(v, "ndim", 0) > 0:
        return [_norm(x) for x in v.tolist()]
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if isinstance(v, float) and math.isnan(v):
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def assert_frames_match(got: pd.DataFrame, exp: pd.DataFrame, keys: list[str] | None = None,
                        rel: float = 1e-9, ordered: bool = False) -> None:
    """Same columns, same rows (by key or in order), floats within ``rel``."""
    assert list(got.columns) == list(exp.columns), (list(got.columns), list(exp.columns))
    assert len(got) == len(exp), (len(got), len(exp))
    if not ordered and len(got) > 1:
        sort = keys or list(got.columns)
        got = got.sort_values(sort, na_position="first", kind="mergesort").reset_index(drop=True)
        exp = exp.sort_values(sort, na_position="first", kind="mergesort").reset_index(drop=True)
    for c in got.columns:
        for i, (a, b) in enumerate(zip(got[c].tolist(), exp[c].tolist())):
            a, b = _norm(a), _norm(b)
            if a is None or b is None:
                assert a is None and b is None, (c, i, a, b)
            elif isinstance(a, float) or isinstance(b, float):
                if a == b:
                    continue
                assert abs(float(a) - float(b)) <= rel * max(1.0, abs(float(b))), (c, i, a, b)
            elif hasattr(a, "isoformat") and hasattr(b, "isoformat"):
                assert str(pd.Timestamp(a)) == str(pd.Timestamp(b)), (c, i, a, b)
            else:
                assert a == b, (c, i, a, b)
