"""Portable seeded hashing.

``hash60(tag, x)`` is the integer value of the first 15 hexadecimal digits of
``md5(tag + ":" + x)``.  It is the same in Spark, DuckDB and Python, does not
depend on partitioning or row order, and is uniform on [0, 2^60).  The tag
names the purpose and the seed, so that samples and splits drawn with
different tags are independent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_SPACE = 1 << 60


def hash60(tag: str, value: Column) -> Column:
    """Seeded 60-bit hash of a column's string form, as a non-negative long."""
    digest = F.md5(F.concat(F.lit(tag + ":"), value.cast("string")))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def uniform01(tag: str, value: Column) -> Column:
    """A score uniform on [0, 1) that depends only on the tag and the value."""
    return hash60(tag, value).cast("double") / float(HASH_SPACE)


def seed_tag(purpose: str, seed: int) -> str:
    """Hash tag for one seeded choice."""
    return f"{purpose}{seed}"
