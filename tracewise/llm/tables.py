"""Reading corpus tables and helpers that several corpus operators share."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracewise.session import ensure_checkpoint_dir
from tracewise.sources.staging import stage

#: ASCII letters in lower case, digits and all bytes of other characters stay; the rest separates words.
_WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))

#: Column that holds the key of a row.
ROW_KEY = "__row_key"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` of the folder ``root``."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def column(name: str) -> Column:
    """The column of exactly this name, dots and all."""
    return F.col("`" + name.replace("`", "``") + "`")


def checkpointed(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder.

    Later passes read the stored rows, also after an executor is lost.  Spark
    deletes them when nothing refers to them any more if
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def text_bytes(name: str) -> Column:
    """UTF-8 bytes of a text column, a null text being empty."""
    return F.coalesce(column(name).cast("string"), F.lit("")).cast("binary")


def keyed_rows(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``docs`` with a key of its own for every row, in the column ``__row_key``.

    Keys have the order of the ids, rows without an id last, so an operator that
    takes the key as its id settles ties by id and then by place.  The place is a
    row's file and its number there, which stay the same however often and
    wherever the file is read.  Rows that do not come straight from files are
    written first.
    """
    try:
        place = docs.metadataColumn("_metadata")
    except AnalysisException:
        docs = stage(docs, "rows")
        place = docs.metadataColumn("_metadata")
    key = F.struct(column(id_col).isNull().alias("missing"), column(id_col).alias("id"),
                   F.xxhash64(place["file_path"]).alias("file"), place["row_index"].alias("row"))
    return docs.select("*", key.alias(ROW_KEY))


def without_rows(keyed: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows of ``keyed`` whose key is not in ``dropped(doc_id)``, without their keys.

    The dropped keys are written first, so the planner knows their size: it broadcasts
    them below ``spark.sql.autoBroadcastJoinThreshold`` and shuffles otherwise.
    """
    keys = stage(dropped.select(F.col("doc_id").alias("__dropped_key")), "dropped-rows")
    return keyed.join(keys, F.col(ROW_KEY) == F.col("__dropped_key"), "left_anti").drop(ROW_KEY)


def words_of(text: bytes) -> list[bytes]:
    """Lower-cased words of a UTF-8 text: runs of ASCII letters, digits and non-ASCII characters."""
    return text.translate(_WORD_BYTES).split()
