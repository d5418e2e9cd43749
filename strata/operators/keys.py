"""Dense surrogate keys in natural-key order, computed without a single-task global sort.

``row_number() OVER (ORDER BY key)`` would pull every row into one task. Instead the rows are
range-partitioned by the natural key and sorted within each partition, then checkpointed to
the cluster's checkpoint folder so partition contents stay fixed. Each row's position inside
its partition comes from ``monotonically_increasing_id``; per-partition counts (one row per
partition, a bounded table) give each partition's offset, and that small table is broadcast.
The result equals ``start + row_number() OVER (ORDER BY key)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.session import ensure_checkpoint_dir

_PART = "_key_part"
_POS = "_key_pos"


def assign_dense_keys(
    df: DataFrame,
    natural_key: str,
    key_column: str,
    start_after: int = 0,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``key_column`` = start_after + 1, 2, 3 ... in ascending ``natural_key`` order.

    ``natural_key`` must be unique and non-null in ``df``.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, F.col(natural_key)).sortWithinPartitions(natural_key)
    fixed = ranged.checkpoint(eager=True)
    located = fixed.withColumn(_PART, F.spark_partition_id()).withColumn(
        _POS, F.monotonically_increasing_id()
    )
    located = located.withColumn(
        _POS, F.col(_POS) - F.shiftleft(F.col(_PART).cast("bigint"), 33)
    )
    counts = located.groupBy(_PART).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        _PART,
        F.coalesce(
            F.sum("_n").over(
                Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_offset"),
    )
    keyed = located.join(F.broadcast(offsets), _PART)
    return keyed.withColumn(
        key_column, F.lit(start_after).cast("bigint") + F.col("_offset") + F.col(_POS) + 1
    ).drop(_PART, _POS, "_offset")
