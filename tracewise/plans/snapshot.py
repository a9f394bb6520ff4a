"""The conformed trace table a run of reports shares.

Reports read the conformed table, not the raw deliveries: conforming means a
shuffle of every delivery on ``trace_id``, which should happen once per run,
not once per report.  ``conformed_snapshot`` writes the conformed table of a
data root once per Spark application into the shared checkpoint folder and
returns it read back, so every report gets column pruning, date-folder
pruning and no repeated de-duplication.  Inputs are taken as a snapshot: a
run sees the tables as they were when it first read them (pass
``refresh=True`` to conform again).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracewise.operators.ingest import conform_for_storage
from tracewise.session import configure, work_path
from tracewise.sources.tables import read_traces
from tracewise.sources.trace_table import read_trace_table, write_trace_table

_written: dict[tuple[str, str, str], str] = {}


def register_snapshot(spark: SparkSession, root: str, path: str, cutover=None) -> None:
    """Use the trace table that this run wrote at ``path``, and nobody changes, as the snapshot of ``root``."""
    _written[(spark.sparkContext.applicationId, str(root), str(cutover))] = path


def conformed_snapshot(spark: SparkSession, root: str, cutover=None, refresh: bool = False,
                       with_version: bool = False) -> DataFrame:
    """Conformed traces of ``root``, written once per application and read back."""
    configure(spark)
    key = (spark.sparkContext.applicationId, str(root), str(cutover))
    if key not in _written or refresh:
        path = work_path(spark, "conformed")
        write_trace_table(conform_for_storage(read_traces(spark, root), cutover), path)
        register_snapshot(spark, root, path, cutover)
    return read_trace_table(spark, _written[key], with_version=with_version)
