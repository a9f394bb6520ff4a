"""Cleaning and tokenizing a document table for language-model training.

Each stage takes the documents that the stage before kept.  Its result is written
to the shared work folder and read again, so a lost executor costs at most the
stage that is running.  The table of a stage is removed once the next one is written.

Every decision concerns one row.  A row without an id, or one that shares its id
with others, is kept or dropped on its own account; of equal rows one stays.  Null
and empty texts are clean, and all but one of them are duplicates.  Further
columns pass through, whatever their names, and an empty table stays empty.
"""

from __future__ import annotations

import os
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracewise.llm import decontamination, exact_dedup, sentencepiece_codec, simhash, toxicity
from tracewise.llm.jobs import LEAST_SCORE, toxicity_model
from tracewise.llm.tables import ROW_KEY, keyed_rows, read_table, without_rows
from tracewise.sources.staging import Scratch


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    rows = keyed_rows(docs)
    scores = toxicity.toxicity_scores(rows, toxicity_model(spark, docs, root), ROW_KEY)
    return without_rows(rows, scores.filter(F.col("score") >= LEAST_SCORE))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group whose texts are equal but for white space."""
    rows = keyed_rows(docs)
    return without_rows(rows, exact_dedup.exact_duplicates(rows, ROW_KEY).filter(~F.col("kept")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of close fingerprints."""
    rows = keyed_rows(docs)
    return without_rows(rows, simhash.near_duplicates(rows, ROW_KEY).filter("doc_id != component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that do not repeat benchmark passages to a notable part."""
    rows = keyed_rows(docs)
    overlap = decontamination.benchmark_overlap(rows, read_table(spark, root, "benchmark"), ROW_KEY)
    return without_rows(rows, overlap.filter("contaminated"))


def encode_pieces(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """SentencePiece ids of the documents that are left."""
    return sentencepiece_codec.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("piece ids", encode_pieces),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents of the folder ``root``."""
    docs = read_table(spark, root, "documents")
    with ExitStack() as before:
        for name, apply in STAGES:
            scratch = Scratch(spark, name.replace(" ", "-"))
            docs = scratch.stage(apply(spark, docs, root), "kept")
            before.close()
            before.push(scratch)
        before.pop_all()  # the last table is the result
    return docs
