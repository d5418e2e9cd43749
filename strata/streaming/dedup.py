"""Pass each key downstream once, as first delivered.

Deliveries come in arrival order, so a key's first row is in the first micro-batch that has the key.
``foreachBatch`` takes each key's least row by arrival (file time, file name, then the row's values as
text, nulls lowest), leaves out the keys that earlier micro-batches have passed, and writes the rest
under the batch id, so a replayed batch overwrites its own output. The rows written are also the
memory of keys seen: it lies on disk, survives restarts, and takes no executor's memory, however many
keys there are. Of them only the keys are read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.latest import first_arrival_first, latest_per_key
from strata.streaming.deliveries import run_until_caught_up


def _passed_before(spark: SparkSession, folder: str, key: str, batch_id: int) -> DataFrame | None:
    """The keys that micro-batches before this one have passed; None without any."""
    try:
        passed = spark.read.parquet(folder)
    except AnalysisException:
        return None
    # Keys compress well, so Spark takes them for a small table. The hint keeps them from being broadcast.
    return passed.filter(F.col("batch") < batch_id).select(key).hint("merge")


def first_deliveries(
    stream: DataFrame, key: str, columns: Sequence[str], out_folder: str, checkpoint: str,
    name: str = "first_deliveries",
) -> None:
    """Run until caught up; each key's first delivery lands once under ``out_folder``."""
    rows_folder = f"{out_folder}/rows"

    def emit(batch: DataFrame, batch_id: int) -> None:
        rows = batch.filter(F.col(key).isNotNull()).select(*columns)
        firsts = latest_per_key(rows, [key], first_arrival_first(rows, [key]), seldom_repeated=True)
        passed = _passed_before(batch.sparkSession, rows_folder, key, batch_id)
        if passed is not None:
            firsts = firsts.join(passed, key, "left_anti").select(*columns)
        firsts.write.mode("overwrite").parquet(f"{rows_folder}/batch={batch_id}")

    query = (
        stream.writeStream.queryName(name)
        .foreachBatch(emit)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(query)


def read_first_deliveries(spark: SparkSession, out_folder: str, columns: Sequence[str]) -> DataFrame:
    """Every row the deduplicated stream emitted."""
    return spark.read.parquet(f"{out_folder}/rows").select(*columns)
