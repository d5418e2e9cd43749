"""Shared setup of the jobs: a fresh lake per run and the lazy model."""

from __future__ import annotations

from pyspark.sql import SparkSession

from strata.plans.model import RetailModel
from strata.plans.warehouse import Warehouse
from strata.session import new_lake_root
from strata.sources.tables import Lake


def new_warehouse(spark: SparkSession, bronze_root: str, appended=None) -> Warehouse:
    """A warehouse writing into a fresh lake folder under the shared work folder."""
    return Warehouse(spark, Lake(spark, new_lake_root(spark)), bronze_root, appended)


def model(spark: SparkSession, bronze_root: str) -> RetailModel:
    return RetailModel(spark, bronze_root)
