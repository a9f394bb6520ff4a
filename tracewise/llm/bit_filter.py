"""A bounded bit filter (Bloom filter) over a column of hashes, built and used by Spark tasks.

It answers whether a hash may stand in the column, or may stand in it more than
once.  A hash that does is never missed.  The filter has an upper size, so it can be
sent to every executor; a fuller filter lets more rows through that do not belong.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Largest filter that is sent to the executors, in bits (32 MiB).
MAX_FILTER_BITS = 1 << 28
#: Filter bits for each row, as long as the filter is below its largest size.
BITS_PER_ROW = 16
#: Bits of the filter that one task merges.
SEGMENT_BITS = 1 << 20


def _positions(hashes: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Two different filter positions for every hash; ``bits`` is a power of two."""
    h = hashes.view(np.uint64)
    first = h & np.uint64(bits - 1)
    step = (h >> np.uint64(32)) | np.uint64(1)
    return first, (first + step) & np.uint64(bits - 1)


def _filter_bits(hashes: DataFrame, bits: int, least: int) -> np.ndarray:
    """The filter's bits that ``least`` (one or two) or more rows of ``hashes`` have set, packed.

    Each task sends, for every segment of the filter, the positions it has seen
    once and those it has seen more often; one task per segment adds them up.
    """
    segment_bits = min(bits, SEGMENT_BITS)

    def seen(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [np.concatenate(_positions(b.column(0).to_numpy(zero_copy_only=False), bits)) for b in batches]
        if not parts:
            return
        at, times = np.unique(np.concatenate(parts), return_counts=True)
        segment = (at // segment_bits).astype(np.int64)
        within = (at % segment_bits).astype("<u4")
        cuts = np.flatnonzero(np.diff(segment)) + 1
        rows = [(int(s[0]), w[t == 1].tobytes(), w[t > 1].tobytes())
                for s, w, t in zip(np.split(segment, cuts), np.split(within, cuts), np.split(times, cuts)) if len(s)]
        yield pa.RecordBatch.from_pylist([{"segment": s, "once": a, "more": b} for s, a, b in rows],
                                         pa.schema([("segment", pa.int64()), ("once", pa.binary()), ("more", pa.binary())]))

    def merged(key: tuple, pieces: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        times = np.zeros(segment_bits, np.uint8)
        for piece in pieces:
            for once, more in zip(piece["once"], piece["more"]):
                at = np.frombuffer(once, "<u4")
                times[at] = np.minimum(times[at] + 1, 2)
                times[np.frombuffer(more, "<u4")] = 2
        yield pd.DataFrame({"segment": [key[0]], "bits": [np.packbits(times >= least, bitorder="little").tobytes()]})

    packed = np.zeros(max(1, bits // 8), np.uint8)
    pieces = hashes.mapInArrow(seen, "segment long, once binary, more binary")
    for row in pieces.groupBy("segment").applyInPandas(merged, "segment long, bits binary").toLocalIterator():
        start = row["segment"] * segment_bits // 8
        packed[start:start + segment_bits // 8] = np.frombuffer(row["bits"], np.uint8)
    return packed


@dataclass
class BitFilter:
    """Bits set by the hashes of a column, held by every executor."""

    packed: Broadcast
    bits: int

    @classmethod
    def of(cls, df: DataFrame, name: str, least: int = 1, max_bits: int = MAX_FILTER_BITS) -> BitFilter:
        """Filter of the hashes that stand in the bigint column ``name`` at least ``least`` (one or two) times.

        ``df`` is read twice, so it should be stored.
        """
        wanted = max(64, df.count() * BITS_PER_ROW)
        bits = min(max_bits, 1 << (wanted - 1).bit_length())
        return cls(df.sparkSession.sparkContext.broadcast(_filter_bits(df.select(name), bits, least)), bits)

    def hits(self, hashes: np.ndarray) -> np.ndarray:
        """For every 64-bit hash, whether the column may hold it."""
        packed, hit = self.packed.value, np.ones(len(hashes), bool)
        for at in _positions(hashes, self.bits):
            hit &= (packed[(at >> np.uint64(3)).astype(np.int64)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1
        return hit

    def may_hold(self, name: str) -> Column:
        """The same as a column expression."""
        @F.pandas_udf("boolean")
        def hit(hashes: pd.Series) -> pd.Series:
            return pd.Series(self.hits(hashes.to_numpy(np.int64)))

        return hit(name)
