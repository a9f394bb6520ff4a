"""Hashed terms of texts, one row per text with its buckets side by side.

A text's terms stay together in its row, so counting, weighting and projecting them
needs no shuffle, and texts without terms keep their row.  Tasks work on whole Arrow
batches: each distinct word or word pair of a batch is hashed once, and the rest is
arithmetic on arrays.  Models over the buckets are arrays as long as the hash space.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import md5

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracewise.functions.text import N_BUCKETS, word_tokens

#: Words that a task counts at once, so that its memory does not follow the length of texts.
WORDS_AT_ONCE = 500_000


def buckets_of(terms: pa.Array) -> np.ndarray:
    """Bucket of every term, the same as ``functions.text.term_bucket`` gives."""
    digests = b"".join([md5(b"term:" + t, usedforsecurity=False).digest() for t in terms.cast(pa.binary()).to_pylist()])
    return ((np.frombuffer(digests, ">u8")[::2] >> np.uint64(4)) % np.uint64(N_BUCKETS)).astype(np.int64)


def count_terms(tokens: pa.ListArray) -> tuple[pa.ListArray, pa.ListArray]:
    """Per text, the buckets of its words and adjacent word pairs in ascending order, and their counts."""
    row = np.repeat(np.arange(len(tokens)), pc.list_value_length(tokens).to_numpy(zero_copy_only=False))
    coded = tokens.flatten().dictionary_encode()
    code, words = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), coded.dictionary
    follows = row[1:] == row[:-1]
    pairs, place = np.unique((code[:-1] * len(words) + code[1:])[follows], return_inverse=True)
    first, second = np.divmod(pairs, max(1, len(words)))
    joined = pc.binary_join_element_wise(words.take(pa.array(first)), words.take(pa.array(second)), " ")
    found = np.concatenate([row * N_BUCKETS + buckets_of(words)[code], row[1:][follows] * N_BUCKETS + buckets_of(joined)[place]])
    cells, counts = np.unique(found, return_counts=True)
    ends = pa.array(np.searchsorted(cells, np.arange(len(tokens) + 1) * N_BUCKETS), pa.int32())
    return (pa.ListArray.from_arrays(ends, pa.array(cells % N_BUCKETS, pa.int32())),
            pa.ListArray.from_arrays(ends, pa.array(counts, pa.int64())))


def packed_ngrams(texts: DataFrame, text_col: str, *keep: str) -> DataFrame:
    """The columns ``keep`` of every text with its ``buckets`` and their ``counts`` as two aligned arrays."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = pc.sum(pc.list_value_length(batch.column(len(keep)))).as_py() or 0
            step = max(1, batch.num_rows * WORDS_AT_ONCE // max(words, WORDS_AT_ONCE))
            for part in (batch.slice(start, step) for start in range(0, batch.num_rows, step)):
                yield pa.RecordBatch.from_arrays([*part.columns[:len(keep)], *count_terms(part.column(len(keep)))],
                                                 names=[*keep, "buckets", "counts"])

    rows = texts.select(*keep, word_tokens(F.col(text_col)).alias("_tokens"))
    lists = [T.StructField("buckets", T.ArrayType(T.IntegerType())), T.StructField("counts", T.ArrayType(T.LongType()))]
    return rows.mapInArrow(count, T.StructType(rows.schema.fields[:len(keep)] + lists))


def cells_of(batch: pa.RecordBatch, values: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row number, bucket and value of everything that the packed rows of a batch hold."""
    buckets = batch.column("buckets")
    row = np.repeat(np.arange(len(buckets)), pc.list_value_length(buckets).to_numpy(zero_copy_only=False))
    return (row, buckets.flatten().to_numpy(zero_copy_only=False).astype(np.int64),
            batch.column(values).flatten().to_numpy(zero_copy_only=False).astype(np.float64))


def _weights(batch: pa.RecordBatch, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row number, bucket and weight: count * idf, scaled to unit length per row."""
    row, bucket, count = cells_of(batch, "counts")
    raw = count * idf[bucket]
    return row, bucket, raw / np.sqrt(np.bincount(row, raw * raw, batch.num_rows))[row]


def weighted(packed: DataFrame, idf: np.ndarray) -> DataFrame:
    """``packed`` rows with unit-length TF-IDF ``weights`` in place of their counts."""
    shared = packed.sparkSession.sparkContext.broadcast(idf)

    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.list_value_length(batch.column("buckets")).to_numpy(zero_copy_only=False)
            ends = pa.array(np.append(0, np.cumsum(lengths)), pa.int32())
            weights = pa.ListArray.from_arrays(ends, pa.array(_weights(batch, shared.value)[2]))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], weights], names=[*batch.schema.names[:-1], "weights"])

    return packed.mapInArrow(weigh, T.StructType([*packed.schema.fields[:-1], T.StructField("weights", T.ArrayType(T.DoubleType()))]))


def projected(packed: DataFrame, idf: np.ndarray, vectors: np.ndarray) -> DataFrame:
    """``packed`` rows with ``values``, their weights dotted with each column of ``vectors``, in place of their terms."""
    shared = packed.sparkSession.sparkContext.broadcast((idf, vectors))

    def dot(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            idf, vectors = shared.value
            row, bucket, weight = _weights(batch, idf)
            dots = np.zeros((batch.num_rows, vectors.shape[1]))
            for j, vector in enumerate(vectors.T):
                dots[:, j] = np.bincount(row, weight * vector[bucket], batch.num_rows)
            ends = pa.array(np.arange(batch.num_rows + 1) * vectors.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], pa.ListArray.from_arrays(ends, pa.array(dots.ravel(), pa.float64()))],
                                             names=[*batch.schema.names[:-2], "values"])

    return packed.mapInArrow(dot, T.StructType([*packed.schema.fields[:-2], T.StructField("values", T.ArrayType(T.DoubleType()))]))
