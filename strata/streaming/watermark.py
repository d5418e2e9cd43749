"""Units per sale day from a delivery stream, dropping rows later than a lateness threshold.

Each delivery's watermark is the greatest sale date of all earlier deliveries minus the
threshold (none for the very first delivery); a row dated before its delivery's watermark is
late. Within a micro-batch the deliveries are ranked by arrival and each one's watermark comes
from the batch state plus the deliveries before it, so the result does not depend on how many
deliveries a batch holds. Each batch writes its partial day counts, its late rows and its
greatest date under its own batch id, so a replayed batch overwrites rather than adds.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.streaming.deliveries import run_until_caught_up

FILE_TIME = "_file_time"
FILE_NAME = "_file_name"


def _state_before(spark: SparkSession, folder: str, batch_id: int):
    try:
        state = spark.read.parquet(folder)
    except AnalysisException:
        return None
    return state.filter(F.col("batch_id") < batch_id).agg(F.max("max_date")).first()[0]


def count_with_lateness(
    stream: DataFrame,
    out_folder: str,
    checkpoint: str,
    event_date: str = "sale_date",
    amount: str = "quantity",
    lateness_days: int = 30,
    name: str = "daily_units",
) -> None:
    """Run the watermarked count until caught up; partial results land under ``out_folder``."""
    partial_dir, late_dir, state_dir = (
        f"{out_folder}/partial",
        f"{out_folder}/late",
        f"{out_folder}/_state",
    )

    def each(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.filter(F.col(event_date).isNotNull())
        prior = _state_before(spark, state_dir, batch_id)
        files = rows.groupBy(FILE_TIME, FILE_NAME).agg(F.max(event_date).alias("_file_max"))
        earlier = Window.orderBy(FILE_TIME, FILE_NAME).rowsBetween(Window.unboundedPreceding, -1)
        previous = F.max("_file_max").over(earlier)
        if prior is not None:
            previous = F.greatest(previous, F.lit(prior))
        marks = files.select(
            FILE_TIME, FILE_NAME, F.date_sub(previous, lateness_days).alias("_watermark")
        )
        # One row per delivery of this micro-batch, a set bounded by the trigger's file limit.
        judged = rows.join(F.broadcast(marks), [FILE_TIME, FILE_NAME])
        late = F.col("_watermark").isNotNull() & (F.col(event_date) < F.col("_watermark"))
        judged.filter(late).withColumnRenamed("_watermark", "watermark").write.mode("overwrite").parquet(
            f"{late_dir}/batch={batch_id}"
        )
        judged.filter(~late).groupBy(event_date).agg(
            F.count(F.lit(1)).alias("lines"), F.sum(amount).cast("bigint").alias("units")
        ).write.mode("overwrite").parquet(f"{partial_dir}/batch={batch_id}")
        known = [d for d in (prior, rows.agg(F.max(event_date)).first()[0]) if d is not None]
        newest = max(known) if known else None
        spark.createDataFrame([(batch_id, newest)], "batch_id long, max_date date").write.mode(
            "append"
        ).parquet(state_dir)

    query = (
        stream.writeStream.queryName(name)
        .foreachBatch(each)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(query)


def daily_totals(spark: SparkSession, out_folder: str, event_date: str = "sale_date") -> DataFrame:
    """Final result: lines and units per day over every batch's partial counts."""
    partial = spark.read.parquet(f"{out_folder}/partial")
    return partial.groupBy(event_date).agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("units"),
    )


def late_rows(spark: SparkSession, out_folder: str) -> DataFrame:
    """Rows dropped as late, with the delivery they came in and its watermark."""
    return spark.read.parquet(f"{out_folder}/late").drop("batch")
