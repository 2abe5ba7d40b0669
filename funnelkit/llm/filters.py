"""A filter of fixed size for a set of keys, applied before a join so that few texts need a shuffle."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 24  # log2 of the filter's bits: 2 MB, whatever the number of keys


def among(keys: DataFrame):
    """A column function that is true for all of ``keys`` (one column, key: long, not null) and for few others.

    With many more keys than bits it lets everything pass, so a join must follow.
    """
    slot = F.xxhash64("key").bitwiseAND((1 << BITS) - 1)
    words = keys.select(F.shiftright(slot, 6).alias("word"), slot.bitwiseAND(63).cast("int").alias("at"))
    rows = words.groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, at)")).alias("bits")).toPandas()
    bits = np.zeros(1 << (BITS - 6), np.uint64)
    bits[rows["word"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64).view(np.uint64)

    @F.pandas_udf("boolean")
    def inside(slots: pd.Series) -> pd.Series:
        at = slots.to_numpy(np.int64)
        return pd.Series((bits[at >> 6] >> (at & 63).astype(np.uint64) & np.uint64(1)).astype(bool))

    return lambda key: inside(F.xxhash64(key).bitwiseAND((1 << BITS) - 1))
