"""Whole-frame column operations: renaming and trimming, each as one projection."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from strata.functions.rules import trim_spaces


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lower-case every column name; refuse names that would collide."""
    lowered = [c.lower() for c in df.columns]
    if len(set(lowered)) != len(lowered):
        raise ValueError(f"lower-casing would merge columns: {df.columns}")
    return df.toDF(*lowered)


def trim_string_columns(df: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Trim outer spaces of every string column except those in ``keep``, in one projection."""
    keep = set(keep)
    return df.select(
        *[
            trim_spaces(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, StringType) and f.name not in keep
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def text_of(df: DataFrame, names: Iterable[str]) -> list:
    """Each named column cast to text, for comparisons that read values as text."""
    return [F.col(n).cast("string") for n in names if n in df.columns]
