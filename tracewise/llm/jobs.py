"""Corpus jobs: each applies one operator to whole tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracewise.llm import (decontamination, embedding_dedup, exact_dedup, line_dedup, quality, secret_scan, sentencepiece_codec, simhash, spelling,
                           token_alignment, token_files, toxicity, url_filter)
from tracewise.llm.tables import read_table
from tracewise.session import work_path

#: A document is predicted to have a label from this score on.
LEAST_SCORE = 0.7

#: Domain rules of the URL filter.
URL_RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))

#: One word in so many loses a letter before spelling variants are counted.
SLIPS = 199


def held_out(parts: int, part: int) -> Column:
    """Whether a document's labels are kept for testing, by the CRC-32 of its id modulo ``parts``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def exact_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Which documents repeat another's text, white space aside, and which one stays."""
    return exact_dedup.exact_duplicates(read_table(spark, root, "documents"))


def near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, root, "documents"))


def benchmark_overlap_job(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats passages of the benchmark items."""
    return decontamination.benchmark_overlap(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def piece_ids_job(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """SentencePiece ids of every document; the model comes from ``TOKENIZER_DIR`` unless given."""
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return sentencepiece_codec.encode_documents(read_table(spark, root, "documents"), model_path)


def toxicity_model(spark: SparkSession, docs: DataFrame, root: str) -> bytes:
    """The toxicity model fitted on the labels of ``root`` that are not held out."""
    return toxicity.train_toxicity(docs, read_table(spark, root, "labels").filter(~held_out(3, 1)))


def toxicity_job(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document: score, prediction and the offsets of its toxic words."""
    docs = read_table(spark, root, "documents")
    scores = toxicity.toxicity_scores(docs, toxicity_model(spark, docs, root))
    return scores.select("doc_id", held_out(3, 1).alias("held_out"), "score",
                         (F.col("score") >= LEAST_SCORE).cast("int").alias("predicted"), "spans")


def token_files_job(spark: SparkSession, root: str, tokenizer_path: str | None = None, out: str | None = None) -> DataFrame:
    """Write the corpus as binary token files and report every document's place in them.

    The tokenizer comes from ``TOKENIZER_DIR`` unless given; without ``out`` the
    files go to a fresh folder in the shared work area.
    """
    tokenizer_path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    out = out or work_path(spark, "token-files")
    token_files.write_token_files(read_table(spark, root, "documents"), tokenizer_path, out, end_id=1)
    return token_files.token_file_summary(spark, out)


def secrets_job(spark: SparkSession, root: str) -> DataFrame:
    """Where every document holds passwords, keys and tokens."""
    return secret_scan.secrets(read_table(spark, root, "documents"))


def url_verdicts_job(spark: SparkSession, root: str) -> DataFrame:
    """Which pages' URLs to allow and which to block."""
    return url_filter.judge_urls(read_table(spark, root, "pages"), URL_RULES)


def quality_job(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document: score and prediction."""
    docs = read_table(spark, root, "documents")
    model = quality.train_quality(docs, read_table(spark, root, "labels").filter(~held_out(4, 2)))
    return quality.quality_scores(docs, model).select(
        "doc_id", held_out(4, 2).alias("held_out"), "score", (F.col("score") >= LEAST_SCORE).cast("int").alias("predicted"))


def similar_lines_job(spark: SparkSession, root: str) -> DataFrame:
    """Which lines of the documents repeat others nearly or exactly, and which one stays."""
    return line_dedup.similar_lines(read_table(spark, root, "documents"))


def similar_vectors_job(spark: SparkSession, root: str) -> DataFrame:
    """Which embeddings of equal label are nearly the same, and which one of each group stays."""
    return embedding_dedup.similar_vectors(read_table(spark, root, "embeddings"))


def token_alignment_job(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """How every document's byte-level tokens line up with its SentencePiece ids.

    The tokenizer files come from ``folder``, or from ``TOKENIZER_DIR``.
    """
    folder = folder or os.environ["TOKENIZER_DIR"]
    return token_alignment.aligned_tokens(read_table(spark, root, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                                          os.path.join(folder, "piece_bpe_32k.model"))


def spelling_variants_job(spark: SparkSession, root: str, one_in: int = SLIPS) -> DataFrame:
    """Words that are spelled almost like a far more frequent one, with that one."""
    return spelling.spelling_variants(read_table(spark, root, "documents"), one_in=one_in)
