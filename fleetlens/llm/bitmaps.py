"""Bloom filters of fixed size, built by Spark and tested by numpy in tasks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 24


def _probes(key: F.Column) -> F.Column:
    return F.array(*(F.pmod(F.shiftrightunsigned(key, shift), F.lit(BITS)) for shift in (0, 32)))


def build_filter(keys: DataFrame, column: str) -> np.ndarray:
    """A filter of well-mixed 64-bit keys: BITS bits, however many keys there are."""
    words = (keys.select(F.explode(_probes(F.col(column))).alias("bit"))
             .groupBy(F.shiftright("bit", 6).alias("word")).agg(F.expr("bit_or(shiftleft(1L, cast(bit % 64 as int)))").alias("bits")))
    out = np.zeros(BITS // 64, np.uint64)
    for word, bits in words.collect():
        out[word] = np.uint64(bits & (1 << 64) - 1)
    return out


def may_hold(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """True for every key that was put in, and for few others."""
    found = np.ones(len(keys), bool)
    for shift in (0, 32):
        at = (keys >> np.uint64(shift)) & np.uint64(BITS - 1)
        found &= (bits[(at >> np.uint64(6)).astype(np.int64)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)
    return found
