"""A filter of bounded size that says which 64-bit keys may be in a table.

Scans of a whole corpus often need only the few rows whose key occurs in
another table.  The filter grows with the number of keys up to 32 MB, so it can
be sent to every task; a key that is in the table always passes, and the
others that pass are removed by the step that follows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 1 << 23
MOST_FILTER_BITS = 1 << 28
BITS_PER_KEY = 16


def key_filter(keys: DataFrame, column: str) -> np.ndarray:
    """The filter over the bigint ``column``: 64-bit words filled by a
    distributed aggregation, at least ``FILTER_BITS`` / 64 of them."""
    bits = min(MOST_FILTER_BITS, max(FILTER_BITS, 1 << (keys.count() * BITS_PER_KEY).bit_length()))
    slot = F.col(column).bitwiseAND(bits - 1)
    words = (keys.filter(F.col(column).isNotNull())
             .groupBy(F.shiftright(slot, 6).cast("int").alias("word"))
             .agg(F.bit_or(F.expr(f"shiftleft(1L, cast({column} & 63 as int))")).alias("bits")))
    found = words.toPandas()
    out = np.zeros(bits // 64, np.int64)
    out[found["word"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64)
    return out


def may_contain(words: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of the keys (any 64-bit integers) pass the filter."""
    slot = keys.view(np.uint64) & np.uint64(len(words) * 64 - 1)
    word = words.view(np.uint64)[(slot >> np.uint64(6)).astype(np.int64)]
    return ((word >> (slot & np.uint64(63))) & np.uint64(1)).astype(bool)
