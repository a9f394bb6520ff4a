"""Schemas of the delivered trace log and of the conformed trace table."""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of a delivered trace record, as the gateway stores them.
RAW_FIELDS = [
    ("trace_id", T.LongType()),
    ("ts", T.TimestampNTZType()),
    ("ingested_at", T.TimestampNTZType()),
    ("model", T.StringType()),
    ("tenant", T.StringType()),
    ("user_id", T.IntegerType()),
    ("topic", T.StringType()),
    ("prompt", T.StringType()),
    ("response", T.StringType()),
    ("prompt_tokens", T.IntegerType()),
    ("completion_tokens", T.IntegerType()),
    ("latency_ms", T.FloatType()),
    ("cost_usd", T.DoubleType()),
    ("n_tool_calls", T.ShortType()),
    ("is_error", T.BooleanType()),
    ("is_timeout", T.BooleanType()),
    ("is_hallucination", T.BooleanType()),
]
RAW_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RAW_FIELDS])
RAW_COLUMNS = [n for n, _ in RAW_FIELDS]

# A re-export from the system of record carries the batch name as well.
RESEND_SCHEMA = T.StructType(RAW_SCHEMA.fields + [T.StructField("export_batch", T.StringType(), True)])
SCAN_COLUMNS = RAW_COLUMNS + ["export_batch"]

# Columns of the conformed trace table every report reads.
CONFORMED_FIELDS = [
    ("trace_id", T.LongType()),
    ("ts", T.TimestampNTZType()),
    ("date", T.DateType()),
    ("model", T.StringType()),
    ("tenant", T.StringType()),
    ("user_id", T.IntegerType()),
    ("topic", T.StringType()),
    ("prompt", T.StringType()),
    ("response", T.StringType()),
    ("prompt_tokens", T.IntegerType()),
    ("completion_tokens", T.IntegerType()),
    ("total_tokens", T.IntegerType()),
    ("latency_ms", T.DoubleType()),
    ("cost_usd", T.DoubleType()),
    ("n_tool_calls", T.ShortType()),
    ("status", T.StringType()),
    ("is_error", T.BooleanType()),
    ("is_timeout", T.BooleanType()),
    ("is_hallucination", T.BooleanType()),
    ("regime", T.StringType()),
]
CONFORMED_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in CONFORMED_FIELDS])
CONFORMED_COLUMNS = [n for n, _ in CONFORMED_FIELDS]

# The stored trace table keeps the delivery time as its merge version.
VERSION_COLUMN = "ingested_at"

PRICE_SCHEMA = T.StructType([
    T.StructField("model", T.StringType(), True),
    T.StructField("price_in", T.DoubleType(), True),
    T.StructField("price_out", T.DoubleType(), True),
])

HEDGE_SCHEMA = T.StructType([T.StructField("token", T.StringType(), True)])
