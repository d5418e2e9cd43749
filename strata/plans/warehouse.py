"""The stored flow: bronze to silver tables, gold dimensions and the fact, in one lake.

Silver tables are rebuilt from bronze and overwritten in place. Gold tables are merged: the
stored version is read, the merge result is written to a new version folder and the catalog
name is pointed at it. Side reports (null counts, repeated keys, quarantined rows) are written
next to the data under the ``quality`` database.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from strata.operators.latest import ARRIVAL_COLUMNS
from strata.operators.quality import (
    profile_duplicate_keys,
    profile_nulls,
    split_by_rules,
)
from strata.plans import gold
from strata.plans.silver import build_silver
from strata.sources.bronze import (
    BRONZE_KEYS,
    DATASETS,
    SILVER_KEYS,
    ingest_checkpoint,
    read_bronze,
    read_withdrawn,
)
from strata.sources.tables import Lake

# Name of the gold table of each dataset.
GOLD_TABLES = {
    "category": "gold.dim_category",
    "stores": "gold.dim_stores",
    "warranty": "gold.dim_warranty",
    "products": "gold.products",
    "sales": "gold.fact_sales",
}

GATE_RULES = {
    "category": gold.CATEGORY_RULES,
    "stores": gold.STORES_RULES,
    "warranty": gold.WARRANTY_RULES,
    "products": gold.PRODUCTS_RULES,
    "sales": gold.SALES_RULES,
}


class Warehouse:
    """Silver and gold tables of one lake, fed from a bronze root (plus appended folders)."""

    def __init__(
        self,
        spark: SparkSession,
        lake: Lake,
        bronze_root: str,
        appended: Mapping[str, Sequence[str]] | None = None,
    ):
        self.spark = spark
        self.lake = lake
        self.bronze_root = bronze_root
        self.appended = dict(appended or {})

    def bronze(self, dataset: str) -> DataFrame:
        """All bronze rows but those of files that this lake has withdrawn."""
        rows = read_bronze(self.spark, self.bronze_root, dataset, self.appended.get(dataset, ()))
        withdrawn = read_withdrawn(self.spark, ingest_checkpoint(self.lake.root, dataset))
        if withdrawn is None:
            return rows
        return rows.join(withdrawn, list(ARRIVAL_COLUMNS), "left_anti").select(*rows.columns)

    # Silver -------------------------------------------------------------------------------

    def build_silver(self, dataset: str, side_reports: bool = True) -> DataFrame:
        """Overwrite ``silver.<dataset>`` from bronze; optionally write its side reports.

        The table and its two reports are independent jobs over the same bronze rows, so they
        are submitted together from separate threads.
        """
        bronze = self.bronze(dataset)
        for database in ("silver", "quality"):
            self.lake.prepare(database)
        writes = {
            "table": lambda: self.lake.overwrite(build_silver(dataset, bronze), f"silver.{dataset}")
        }
        if side_reports:
            writes["nulls"] = lambda: self.lake.overwrite(
                profile_nulls(bronze, f"bronze_{dataset}"), f"quality.{dataset}_null_counts"
            )
            writes["keys"] = lambda: self.lake.overwrite(
                profile_duplicate_keys(bronze, BRONZE_KEYS[dataset]),
                f"quality.{dataset}_duplicate_keys",
            )
        with ThreadPoolExecutor(max_workers=len(writes)) as pool:
            futures = {name: pool.submit(fn) for name, fn in writes.items()}
            results = {name: f.result() for name, f in futures.items()}
        return results["table"]

    def build_all_silver(self, datasets: Sequence[str] = DATASETS) -> dict[str, DataFrame]:
        return {d: self.build_silver(d) for d in datasets}

    def silver(self, dataset: str) -> DataFrame:
        """The stored silver table, built (without side reports) when absent."""
        name = f"silver.{dataset}"
        table = self.lake.table(name)
        return table if table is not None else self.build_silver(dataset, side_reports=False)

    def gate(self, dataset: str, silver: DataFrame | None = None) -> DataFrame:
        """Rows of silver passing the dataset's key rules; failures go to a quarantine table."""
        rows = self.silver(dataset) if silver is None else silver
        passed, failed = split_by_rules(rows, GATE_RULES[dataset])
        self.lake.overwrite(failed, f"quality.{dataset}_quarantine")
        return passed

    # Gold ---------------------------------------------------------------------------------

    def _stored(self, dataset: str) -> DataFrame | None:
        return self.lake.table(GOLD_TABLES[dataset])

    def load_type1_dimension(self, dataset: str) -> DataFrame:
        """Merge gated silver rows into the dataset's type 1 dimension."""
        builders = {
            "category": gold.dim_category,
            "stores": gold.dim_stores,
            "warranty": gold.dim_warranty,
        }
        merged = builders[dataset](self.gate(dataset), self._stored(dataset))
        return self.lake.write_version(merged, GOLD_TABLES[dataset])

    def load_products(
        self, now: dt.datetime | str, silver: DataFrame | None = None, gated: bool = False
    ) -> DataFrame:
        """Create ``gold.products`` on first load, else merge into it (see gold.load_products).

        The first load is detected by the table's existence in this lake. ``silver`` narrows
        the input to some deliveries; by default it is the whole silver table. With ``gated``
        the rows have already passed the key gate.
        """
        stored = self._stored("products")
        rows = silver if gated and silver is not None else self.gate("products", silver)
        merged = gold.load_products(stored, rows, now)
        return self.lake.write_version(merged, GOLD_TABLES["products"])

    def cluster_by_key(self, name: str, key: str, partitions: int | None = None) -> DataFrame:
        """Rewrite a table ordered by ``key``: each file holds one sorted, disjoint key range.

        Range partitioning samples the key to find boundaries, so files have similar sizes;
        rows are unchanged. The name is pointed at the rewritten files.
        """
        table = self.spark.table(name)
        n = partitions or int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        ordered = table.repartitionByRange(n, key).sortWithinPartitions(key)
        return self.lake.write_version(ordered, name)

    def load_fact(self) -> DataFrame:
        """Join gated sales to the stored dimensions and upsert them into ``gold.fact_sales``."""
        products = self._stored("products")
        warranty = self._stored("warranty")
        if products is None or warranty is None:
            raise RuntimeError("load the product and warranty dimensions before the fact")
        incoming = gold.fact_rows(self.gate("sales"), products, warranty)
        merged = gold.merge_fact(self._stored("sales"), incoming)
        return self.lake.write_version(merged, GOLD_TABLES["sales"])

    def load_gold(self, now: dt.datetime | str, parallel: bool = True) -> dict[str, DataFrame]:
        """Dimensions first, then the fact.

        The four dimensions and the silver sales table do not depend on each other, so their
        Spark jobs are submitted from separate threads and share the cluster; the fact waits for
        all of them, and a failure of any of them stops the load.
        """
        loads = {
            d: (lambda d=d: self.load_type1_dimension(d)) for d in ("category", "stores", "warranty")
        }
        loads["products"] = lambda: self.load_products(now)
        if parallel:
            loads["silver sales"] = lambda: self.silver("sales")
            for database in ("silver", "quality", "gold"):
                self.lake.prepare(database)
            with ThreadPoolExecutor(max_workers=len(loads)) as pool:
                futures = {d: pool.submit(fn) for d, fn in loads.items()}
                out = {d: f.result() for d, f in futures.items()}
            out.pop("silver sales")
        else:
            out = {d: fn() for d, fn in loads.items()}
        out["sales"] = self.load_fact()
        return out


def drop_arrival(df: DataFrame) -> DataFrame:
    return df.drop(*ARRIVAL_COLUMNS)


__all__ = ["GOLD_TABLES", "SILVER_KEYS", "Warehouse", "drop_arrival"]
