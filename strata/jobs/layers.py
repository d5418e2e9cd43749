"""Jobs that build and store the silver and gold tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.jobs.common import new_warehouse
from strata.plans import gold
from strata.plans.silver import SILVER_COLUMNS

# Load times of the two product loads: everything delivered before 2022, then everything.
SECOND_LOAD_CUTOFF = "2022-01-01 00:00:00"
FIRST_LOAD_NOW = "2025-01-01 00:00:00"


def _silver_job(dataset: str):
    def job(spark: SparkSession, bronze_root: str) -> DataFrame:
        stored = new_warehouse(spark, bronze_root).build_silver(dataset)
        return stored.select(*SILVER_COLUMNS[dataset])

    job.__name__ = f"silver_{dataset}"
    job.__doc__ = f"Clean bronze {dataset} into ``silver.{dataset}`` and write its side reports."
    return job


silver_category = _silver_job("category")
silver_products = _silver_job("products")
silver_sales = _silver_job("sales")
silver_stores = _silver_job("stores")
silver_warranty = _silver_job("warranty")


def gold_dim_category(spark: SparkSession, bronze_root: str) -> DataFrame:
    """Load the type 1 category dimension from silver; returns its current rows."""
    wh = new_warehouse(spark, bronze_root)
    return wh.load_type1_dimension("category").select(*gold.DIM_CATEGORY_COLUMNS)


def gold_dim_stores(spark: SparkSession, bronze_root: str) -> DataFrame:
    """Load the type 1 store dimension from silver; returns its current rows."""
    wh = new_warehouse(spark, bronze_root)
    return wh.load_type1_dimension("stores").select(*gold.DIM_STORES_COLUMNS)


def gold_dim_warranty(spark: SparkSession, bronze_root: str) -> DataFrame:
    """Load the warranty dimension, sequenced by claim date; returns its current rows."""
    wh = new_warehouse(spark, bronze_root)
    return wh.load_type1_dimension("warranty").select(*gold.DIM_WARRANTY_COLUMNS)


def gold_dim_products_first_load(spark: SparkSession, bronze_root: str) -> DataFrame:
    """First load of ``gold.products`` at 2025-01-01 UTC into an empty lake."""
    wh = new_warehouse(spark, bronze_root)
    return wh.load_products(FIRST_LOAD_NOW).select(*gold.DIM_PRODUCTS_COLUMNS)


def gold_fact_sales(spark: SparkSession, bronze_root: str) -> DataFrame:
    """Load all dimensions, then upsert the sales fact; returns the stored fact."""
    wh = new_warehouse(spark, bronze_root)
    return wh.load_gold(FIRST_LOAD_NOW)["sales"].select(*gold.FACT_SALES_COLUMNS)


def quality_gate_quarantine(spark: SparkSession, bronze_root: str) -> DataFrame:
    """Gate every silver table by its key rule, write the failing rows to quarantine tables
    (``quality.<dataset>_quarantine``, with the names of the failed rules) and report counts."""
    from strata.plans.reports import quality_gate_counts
    from strata.plans.model import RetailModel
    from strata.sources.bronze import DATASETS

    wh = new_warehouse(spark, bronze_root)
    for dataset in DATASETS:
        wh.gate(dataset)
    stored = RetailModel(spark, bronze_root)
    stored._memo.update({f"silver.{d}": wh.silver(d) for d in DATASETS})
    return quality_gate_counts(stored)
