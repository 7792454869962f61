"""A set of 64-bit hashes as a bitmap of fixed size.

It takes eight megabytes however many hashes it holds, so it can go to every
task. A hash that was put in is always found; others are found at times, more
often the more hashes there are, so that hits need a check of their own.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 26


def bit_filter(hashes: DataFrame, column: str) -> np.ndarray:
    """The bitmap of a long column, put together by Spark."""
    bit = F.pmod(F.col(column), F.lit(BITS))
    words = hashes.select((bit / 64).cast("int").alias("word"),
                          F.call_function("shiftleft", F.lit(1).cast("long"), (bit % 64).cast("int")).alias("bit"))
    found = words.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    bits = np.zeros(BITS // 64, np.uint64)
    bits[found.column("word").to_numpy()] = found.column("bits").to_numpy().view(np.uint64)
    return bits


def may_hold(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each unsigned hash may be in the set."""
    bit = hashes & np.uint64(BITS - 1)
    return (bits[bit >> np.uint64(6)] >> (bit & np.uint64(63))) & np.uint64(1) > 0
