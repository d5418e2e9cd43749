"""Keep the category, store and warranty dimensions current from the streams of their rows.

Every dimension has one checkpointed stream over its bronze folder, whose rows are cleaned on the
way. A micro-batch passes the key gate, is stored in a stage table, and is merged from there into
the dimension, of which only the parts that hold one of its keys are rewritten. Ranks go by stored
arrival times, so a batch that runs again changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.operators.quality import split_by_rules
from strata.plans import gold
from strata.plans.silver import build_silver
from strata.session import ensure_checkpoint_dir
from strata.sources.bronze import SILVER_KEYS, bronze_path, read_bronze
from strata.sources.ingest import await_all
from strata.sources.partitions import PartitionedTable, key_slice
from strata.sources.tables import Lake
from strata.streaming.upserts import merge_batch

# The merge of each dimension, the gate of its key, and how many parts it is stored in.
STREAMED = {
    "category": (gold.dim_category, gold.CATEGORY_RULES, 1),
    "stores": (gold.dim_stores, gold.STORES_RULES, 1),
    "warranty": (gold.dim_warranty, gold.WARRANTY_RULES, 64),
}


def dimension_table(spark: SparkSession, lake: Lake, dataset: str) -> PartitionedTable:
    """The stored dimension of a dataset, in parts by a hash of its key."""
    slices = STREAMED[dataset][2]
    return PartitionedTable(spark, lake.folder("gold", f"streamed_{dataset}"), key_slice(F.col(SILVER_KEYS[dataset]), slices))


def _start(spark: SparkSession, lake: Lake, bronze_root: str, dataset: str) -> StreamingQuery:
    rows = read_bronze(spark, bronze_root, dataset)
    stream = (
        spark.readStream.schema(rows.schema)
        .option("recursiveFileLookup", True)
        .option("maxFilesPerTrigger", 1000)
        .parquet(bronze_path(bronze_root, dataset))
    )
    stage, quarantine = lake.folder("stage", dataset), lake.folder("quality", f"{dataset}_stream_quarantine")
    table = dimension_table(spark, lake, dataset)

    def merge(batch: DataFrame, batch_id: int) -> None:
        gated, failed = split_by_rules(batch, STREAMED[dataset][1])
        failed.write.mode("overwrite").parquet(f"{quarantine}/batch-{batch_id:06d}")
        staged = f"{stage}/batch-{batch_id:06d}"
        gated.write.mode("overwrite").parquet(staged)
        rows = spark.read.parquet(staged)
        merge_batch(table, SILVER_KEYS[dataset], lambda stored, new: STREAMED[dataset][0](new, stored), rows)

    return (
        build_silver(dataset, stream)
        .writeStream.queryName(f"dimension_{dataset}")
        .foreachBatch(merge)
        .option("checkpointLocation", f"{lake.root}/_checkpoints/dimension_{dataset}")
        .trigger(availableNow=True)
        .start()
    )


def update_dimensions(
    spark: SparkSession, lake: Lake, bronze_root: str, datasets: Sequence[str] = tuple(STREAMED)
) -> dict[str, DataFrame]:
    """Merge all rows that arrived since the last run, wait, and return the dimensions.

    Meant to run after every delivery. The gated rows are kept as tables ``stage.<dataset>``.
    """
    ensure_checkpoint_dir(spark)
    await_all({d: _start(spark, lake, bronze_root, d) for d in datasets})
    for dataset in datasets:
        lake.register(f"stage.{dataset}", lake.folder("stage", dataset))
    return {d: dimension_table(spark, lake, d).read() for d in datasets}
