"""A journal of finished steps, for jobs that change several tables.

A step that is in the journal is not done again.  So a job that stopped anywhere goes
on where it was when it is started again, and repeating a finished job changes
nothing.  A step may have been stopped half-way, so it must bear being repeated.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


class Journal:
    """Finished steps of one job, with a small table that each may leave for later ones."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder

    def _read(self, path: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(path)
        except AnalysisException:
            return None

    def once(self, step: str, work: Callable[[], DataFrame | None]) -> DataFrame | None:
        """Do ``work`` unless the journal has ``step``; returns the table it gave, read back."""
        mark, notes = f"{self.folder}/{step}/done", f"{self.folder}/{step}/notes"
        if self._read(mark) is None:
            found = work()
            if found is not None:
                found.coalesce(1).write.mode("overwrite").parquet(notes)
            self._finish(mark)
        return self._read(notes)

    def _finish(self, mark: str) -> None:
        self.spark.range(1).coalesce(1).write.mode("overwrite").parquet(mark)
