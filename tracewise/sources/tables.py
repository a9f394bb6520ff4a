"""Reading the input tables of a data root.

A data root is a folder holding ``traces``, ``trace_resends``,
``model_prices`` and ``hedge_terms`` as Parquet.  Every reader applies an
explicit schema, so files are aligned by column name and never inferred.
"""

from __future__ import annotations

import os
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracewise.sources.schema import (HEDGE_SCHEMA, PRICE_SCHEMA, RAW_SCHEMA, RESEND_SCHEMA,
                                      SCAN_COLUMNS)


def table_path(root: str, name: str) -> str:
    """Location of one input table inside a data root."""
    return os.path.join(root, f"{name}.parquet")


def read_traces(spark: SparkSession, root: str) -> DataFrame:
    """Delivered trace records, every delivery as stored."""
    return spark.read.schema(RAW_SCHEMA).parquet(table_path(root, "traces"))


def read_resends(spark: SparkSession, root: str) -> DataFrame:
    """A re-export of whole request days, with its batch name."""
    return spark.read.schema(RESEND_SCHEMA).parquet(table_path(root, "trace_resends"))


def read_prices(spark: SparkSession, root: str) -> DataFrame:
    """Price book: USD per million prompt and completion tokens by model."""
    return spark.read.schema(PRICE_SCHEMA).parquet(table_path(root, "model_prices"))


def read_hedge_terms(spark: SparkSession, root: str) -> DataFrame:
    """Hedging lexicon, one token per row."""
    return spark.read.schema(HEDGE_SCHEMA).parquet(table_path(root, "hedge_terms"))


def stored_columns(spark: SparkSession, root: str, name: str) -> list[str]:
    """Names of the columns that the files of an input table really hold."""
    return spark.read.option("mergeSchema", True).parquet(table_path(root, name)).columns


def scan_trace_files(spark: SparkSession, paths: list[str], start: date | str | None = None,
                     end: date | str | None = None) -> DataFrame:
    """Read trace files of one data set as one table, matching columns by name.

    Files may list their columns in any order and may lack some of them; a
    missing column reads as null for that file's rows.  Where a path has
    ``date=`` folders, the bounds prune them, and files of other days are never
    opened.  Elsewhere a session in UTC reads ``ts`` as an instant for the
    filter, whose bounds Parquet row-group statistics can then skip by.
    """
    parts = [_scan_path(spark, path, start, end) for path in paths]
    return reduce(DataFrame.unionByName, parts)


def _scan_path(spark: SparkSession, path: str, start, end) -> DataFrame:
    by_day = "date" in spark.read.schema(RESEND_SCHEMA).parquet(path).columns  # lists folders, opens no file
    fields = [f for f in RESEND_SCHEMA.fields if f.name != "ts"]
    # Spark pushes no filter on a timestamp without zone into Parquet, but does on an instant.
    schema = T.StructType([*fields, T.StructField("ts", T.TimestampType()), *([T.StructField("date", T.DateType())] if by_day else [])])
    df = spark.read.schema(schema).parquet(path)
    if start is not None:
        df = df.where(F.col("ts") >= F.lit(f"{start} 00:00:00").cast("timestamp"))
        df = df.where(F.col("date") >= F.lit(str(start)).cast("date")) if by_day else df
    if end is not None:
        after = date.fromisoformat(str(end)) + timedelta(days=1)
        df = df.where(F.col("ts") < F.lit(f"{after} 00:00:00").cast("timestamp"))
        df = df.where(F.col("date") <= F.lit(str(end)).cast("date")) if by_day else df
    return df.withColumn("ts", F.col("ts").cast("timestamp_ntz")).select(*SCAN_COLUMNS)


def scan_traces(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """All trace files of a data root, deliveries and re-exports together."""
    return scan_trace_files(spark, [table_path(root, "traces"), table_path(root, "trace_resends")],
                            start, end)
