"""Keep one row per key: the latest delivery, or the highest sequence, wins.

Deliveries carry two arrival columns: ``_file_time`` (when the file arrived) and ``_file_name``.
The latest arrival of a key is the row with the greatest ``_file_time``, then the greatest
``_file_name``, then the greatest row by its remaining values read as text, nulls lowest. The
last step makes the choice deterministic even for two different rows of one key in one file.

``latest_per_key`` is ``row_number() = 1`` over a window partitioned by the key. Spark plans it
with a partial group limit before the shuffle, so a hot key sends at most one row per map task
across the network, and the final pick happens after the exchange. That limit sorts all that a map
task reads. Where keys seldom repeat, as sales do, it drops next to nothing and its memory grows
with the files, so there the rows are shuffled first and sorted once.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FILE_TIME = "_file_time"
FILE_NAME = "_file_name"
ARRIVAL_COLUMNS = (FILE_NAME, FILE_TIME)
_RANK = "_rank_in_key"


def _other_columns(df: DataFrame, exclude: Iterable[str]) -> list[str]:
    skip = set(exclude) | set(ARRIVAL_COLUMNS)
    return [c for c in df.columns if c not in skip]


def as_text(df: DataFrame, names: Iterable[str]) -> list[Column]:
    """The columns read as text. Text columns stay as they are, so that no sort carries them twice."""
    types = dict(df.dtypes)
    return [F.col(c) if types[c] == "string" else F.col(c).cast("string") for c in names]


def latest_arrival_first(df: DataFrame, exclude: Iterable[str] = ()) -> list[Column]:
    """Sort order putting the latest arrival first (see the module docstring)."""
    return [
        F.col(FILE_TIME).desc_nulls_last(),
        F.col(FILE_NAME).desc_nulls_last(),
    ] + [c.desc_nulls_last() for c in as_text(df, _other_columns(df, exclude))]


def first_arrival_first(df: DataFrame, exclude: Iterable[str] = ()) -> list[Column]:
    """Sort order putting the first arrival first: least time, name, then row text, nulls lowest."""
    return [
        F.col(FILE_TIME).asc_nulls_first(),
        F.col(FILE_NAME).asc_nulls_first(),
    ] + [c.asc_nulls_first() for c in as_text(df, _other_columns(df, exclude))]


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], seldom_repeated: bool = False
) -> DataFrame:
    """One row per key: the first row under ``order``.

    With ``seldom_repeated`` keys, rows are shuffled before anything is sorted.
    """
    if seldom_repeated:
        df = df.repartition(*keys)
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(window)).filter(F.col(_RANK) == 1).drop(_RANK)


def rank_within_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], name: str
) -> DataFrame:
    """Number the rows of each key 1, 2, 3 ... under ``order``."""
    return df.withColumn(name, F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
