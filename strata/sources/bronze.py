"""The bronze layer: every delivered CSV line as text, plus its arrival columns.

A bronze dataset is stored as Parquet at ``<root>/bronze_<dataset>.parquet``, a file or a folder to
which incremental ingest adds one folder a batch, optionally followed by further such folders. Columns keep the
delivered header's names and case; ``_rescued_data``, ``_file_name`` and ``_file_time`` are added
at landing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

DATASETS = ("category", "stores", "products", "sales", "warranty")

# Natural key column of each dataset as delivered (bronze case).
BRONZE_KEYS = {
    "category": "category_id",
    "stores": "Store_ID",
    "products": "Product_ID",
    "sales": "sale_id",
    "warranty": "claim_id",
}

# Natural key column of each dataset after cleaning (silver case).
SILVER_KEYS = {
    "category": "category_id",
    "stores": "store_id",
    "products": "product_id",
    "sales": "sale_id",
    "warranty": "claim_id",
}


def bronze_path(root: str, dataset: str) -> str:
    return f"{root.rstrip('/')}/bronze_{dataset}.parquet"


def read_bronze(
    spark: SparkSession, root: str, dataset: str, appended: Sequence[str] = ()
) -> DataFrame:
    """The bronze rows of one dataset: the landed table plus any appended ingest folders."""
    read = spark.read.option("recursiveFileLookup", True)
    base = read.parquet(bronze_path(root, dataset))
    for folder in appended:
        extra = read.parquet(folder)
        base = base.unionByName(extra.select(*base.columns))
    return base


def ingest_checkpoint(lake_root: str, dataset: str) -> str:
    """The folder in which a lake keeps what it knows about a dataset's files."""
    return f"{lake_root}/_checkpoints/ingest_{dataset}"


def read_withdrawn(spark: SparkSession, checkpoint: str) -> DataFrame | None:
    """(_file_name, _file_time) of the files withdrawn from a dataset; None without any."""
    try:
        return spark.read.parquet(f"{checkpoint}/_withdrawn").distinct()
    except AnalysisException:
        return None


def withdraw(spark: SparkSession, checkpoint: str, file: DataFrame) -> None:
    """Take a file's rows out of bronze for all readers, and keep it from loading again.

    ``file`` has _file_name and _file_time. The lake only notes the file; bronze itself, which may
    be shared, is never rewritten.
    """
    file.select("_file_name", "_file_time").write.mode("append").parquet(f"{checkpoint}/_withdrawn")
