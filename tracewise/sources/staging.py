"""Intermediate tables written to the shared work folder.

An iterative job (power iteration, model fitting) reads its input many times.
Writing that input once as Parquet under ``spark.checkpoint.dir`` cuts the
lineage: later passes and retried tasks re-read the table instead of
recomputing everything before it, and the table survives executor loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracewise.session import work_path


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder in the shared work area and read it back."""
    path = work_path(df.sparkSession, name)
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


class Scratch:
    """Staged tables that only one job reads; leaving the ``with`` block removes them.

    Every object has a fresh folder of its own in the shared work area.
    """

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.spark, self.path, self.tables = spark, work_path(spark, name), 0

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *error: object) -> None:
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)

    def stage(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` into this scratch folder and read it back."""
        self.tables += 1
        path = f"{self.path}/{self.tables}-{name}"
        df.write.option("compression", "zstd").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
