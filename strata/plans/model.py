"""The star schema as lazy DataFrames, built from a bronze root without writing anything.

Reports use this model: each report is one Spark plan from the bronze scans to its result, so
Catalyst prunes the columns a report does not need and pushes its filters to the scans.
Stored, incremental loads live in ``strata.plans.warehouse``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from strata.operators.latest import ARRIVAL_COLUMNS
from strata.plans import gold
from strata.plans.silver import build_silver
from strata.sources.bronze import read_bronze

# Load time of a first product load over everything delivered so far.
FIRST_LOAD_NOW = "2025-01-01 00:00:00"


class RetailModel:
    """Silver tables, dimensions and the sales fact over one bronze root."""

    def __init__(
        self,
        spark: SparkSession,
        bronze_root: str,
        appended: Mapping[str, Sequence[str]] | None = None,
        products_now: str = FIRST_LOAD_NOW,
    ):
        self.spark = spark
        self.bronze_root = bronze_root
        self.appended = dict(appended or {})
        self.products_now = products_now
        self._memo: dict[str, DataFrame] = {}

    def _get(self, name: str, build) -> DataFrame:
        if name not in self._memo:
            self._memo[name] = build()
        return self._memo[name]

    def bronze(self, dataset: str) -> DataFrame:
        return self._get(
            f"bronze.{dataset}",
            lambda: read_bronze(
                self.spark, self.bronze_root, dataset, self.appended.get(dataset, ())
            ),
        )

    def silver(self, dataset: str) -> DataFrame:
        return self._get(f"silver.{dataset}", lambda: build_silver(dataset, self.bronze(dataset)))

    def dim_category(self, with_arrival: bool = False) -> DataFrame:
        df = self._get("gold.dim_category", lambda: gold.dim_category(self.silver("category")))
        return df if with_arrival else df.select(*gold.DIM_CATEGORY_COLUMNS)

    def dim_stores(self, with_arrival: bool = False) -> DataFrame:
        df = self._get("gold.dim_stores", lambda: gold.dim_stores(self.silver("stores")))
        return df if with_arrival else df.select(*gold.DIM_STORES_COLUMNS)

    def dim_warranty(self, with_arrival: bool = False) -> DataFrame:
        df = self._get("gold.dim_warranty", lambda: gold.dim_warranty(self.silver("warranty")))
        return df if with_arrival else df.select(*gold.DIM_WARRANTY_COLUMNS)

    def dim_products(self) -> DataFrame:
        return self._get(
            "gold.products",
            lambda: gold.load_products(None, self.silver("products"), self.products_now),
        )

    def fact(self, with_arrival: bool = False) -> DataFrame:
        df = self._get(
            "gold.fact_sales",
            lambda: gold.fact_rows(
                self.silver("sales"), self.dim_products(), self.dim_warranty()
            ),
        )
        return df if with_arrival else df.select(*gold.FACT_SALES_COLUMNS)

    def sale_rows(self) -> DataFrame:
        """The row that counts for each sale id, without any dimension.

        Sales compress well, so Spark takes them for a small table by their files' size. The hint
        keeps joins from broadcasting them.
        """
        return self._get("sale_rows", lambda: gold.latest_sale_rows(self.silver("sales")).hint("merge"))

    def sale_lines(self) -> DataFrame:
        """The sales fact without ``claim_id``, for reports that need no claims."""
        return self._get(
            "sale_lines",
            lambda: gold.fact_rows(
                self.silver("sales"), self.dim_products(), with_claims=False
            ).drop(*ARRIVAL_COLUMNS),
        )

    def without_arrival(self, df: DataFrame) -> DataFrame:
        return df.drop(*ARRIVAL_COLUMNS)
