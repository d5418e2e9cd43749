"""Ranks and running totals over a whole table, without sorting it in one task.

A window without a partition would pull every row into one task. Instead the rows are
range-partitioned in the wanted order, and ranked and added up within each partition. The counts
and sums of the partitions, one row each, then give every partition its offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import ensure_checkpoint_dir

_PART = "_rank_part"


def rank_with_totals(df: DataFrame, order: Sequence[Column], value: str) -> DataFrame:
    """Add ``rank`` (1, 2, 3 ... in ``order``), ``before`` and ``total``.

    ``before`` is the sum of ``value`` over all rows ranked before, 0 for the first, and ``total``
    that over all rows. ``order`` must tell all rows apart, and ``value`` must not be null.
    """
    ensure_checkpoint_dir(df.sparkSession)
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = df.repartitionByRange(parts, *order).withColumn(_PART, F.spark_partition_id()).checkpoint()
    sums = dealt.groupBy(_PART).agg(F.count(F.lit(1)).alias("_rows"), F.sum(value).alias("_sum"))
    # One row a partition.
    earlier = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = sums.select(
        _PART, F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_rows"),
        F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_sum"), F.sum("_sum").over(everything).alias("total"),
    )
    inside = Window.partitionBy(_PART).orderBy(*order)
    so_far = inside.rowsBetween(Window.unboundedPreceding, 0)
    ranked = dealt.withColumns({"rank": F.row_number().over(inside), "before": F.sum(value).over(so_far) - F.col(value)})
    return ranked.join(F.broadcast(offsets), _PART).select(
        *df.columns, (F.col("rank") + F.col("_rows")).alias("rank"), (F.col("before") + F.col("_sum")).alias("before"), "total"
    )
