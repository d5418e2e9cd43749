"""A set of keys as one bitmap of fixed size, to leave rows out before a shuffle.

Every key sets one bit at its hash. A row whose bit is clear is certainly not in the set; one
whose bit is set may be, and the join that follows decides. The bitmap is put together by Spark
and stays ``BITS`` long whatever the number of keys, so it may be sent to every task.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 26
_BLOCK = 32768  # bits per bitmap that Spark's aggregate returns


def collect_bitmap(keys: DataFrame, place: Column, bits: int = BITS) -> np.ndarray:
    """``bits`` bits, eight to a byte and lowest first, set at every ``place`` (0 to bits - 1)."""
    blocks = (
        keys.select(F.floor(place / _BLOCK).alias("block"), (place % _BLOCK).alias("bit"))
        .groupBy("block").agg(F.bitmap_construct_agg("bit").alias("bits")).collect()
    )
    bitmap = np.zeros(bits // 8, np.uint8)
    for row in blocks:
        at = int(row.block) * _BLOCK // 8
        bitmap[at : at + _BLOCK // 8] = np.frombuffer(bytes(row.bits), np.uint8)
    return bitmap


def is_set(bitmap: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Which of the places have their bit set."""
    return (bitmap[places >> 3] >> (places & 7).astype(np.uint8) & 1).astype(bool)


def maybe_in(keys: DataFrame, column: str) -> Callable[[Column], Column]:
    """A condition on a key column: false only for keys that ``keys`` does not hold."""
    bitmap = collect_bitmap(keys, F.pmod(F.xxhash64(F.col(column)), F.lit(BITS)))
    shared = keys.sparkSession.sparkContext.broadcast(bitmap)

    @F.pandas_udf("boolean")
    def test(places: pd.Series) -> pd.Series:
        return pd.Series(is_set(shared.value, places.to_numpy(np.int64)))

    return lambda key: test(F.pmod(F.xxhash64(key), F.lit(BITS)))
