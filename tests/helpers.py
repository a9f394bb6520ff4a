"""Builders of small conformed-trace frames for hand-made cases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tracewise.sources.schema import CONFORMED_SCHEMA, RAW_SCHEMA

DAY0 = dt.datetime(2025, 1, 1, 12, 0, 0)


def conformed_rows(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Conformed traces with defaults for every column not given."""
    out = []
    for i, r in enumerate(rows):
        ts = r.get("ts", DAY0 + dt.timedelta(minutes=i))
        base = {
            "trace_id": i + 1, "ts": ts, "date": ts.date(), "model": "m", "tenant": "t", "user_id": 1,
            "topic": "x", "prompt": "a b c", "response": "a b d", "prompt_tokens": 10,
            "completion_tokens": 5, "total_tokens": 15, "latency_ms": 100.0, "cost_usd": 0.001,
            "n_tool_calls": 0, "status": "ok", "is_error": False, "is_timeout": False,
            "is_hallucination": False, "regime": "baseline",
        }
        base.update(r)
        out.append(tuple(base[f.name] for f in CONFORMED_SCHEMA.fields))
    return spark.createDataFrame(out, CONFORMED_SCHEMA)


def raw_rows(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Delivered trace records with defaults for every column not given."""
    out = []
    for i, r in enumerate(rows):
        ts = r.get("ts", DAY0 + dt.timedelta(minutes=i))
        base = {
            "trace_id": i + 1, "ts": ts, "ingested_at": ts + dt.timedelta(seconds=5), "model": "m",
            "tenant": "t", "user_id": 1, "topic": "x", "prompt": "a b c", "response": "a b d",
            "prompt_tokens": 10, "completion_tokens": 5, "latency_ms": 100.0, "cost_usd": 0.001,
            "n_tool_calls": 0, "is_error": False, "is_timeout": False, "is_hallucination": False,
        }
        base.update(r)
        out.append(tuple(base[f.name] for f in RAW_SCHEMA.fields))
    return spark.createDataFrame(out, RAW_SCHEMA)


def scored(spark: SparkSession, pairs: list[tuple[float, bool]]) -> DataFrame:
    return spark.createDataFrame(pairs, "score double, label boolean")
