"""Stored tables: file layout after clustering, idempotent registration, replay-safe merges."""

from pyspark.sql import functions as F
from strata.jobs.common import new_warehouse
from strata.plans import gold
from tests.compare import diff, rows_of_spark


def test_registration_is_idempotent(spark, small_dir):
    wh = new_warehouse(spark, small_dir)
    wh.build_silver("category", side_reports=False)
    folder = wh.lake.folder("silver", "category")
    assert wh.lake.register("silver.category", folder) is False
    assert wh.lake.has_table("silver.category")


def test_merging_the_same_deliveries_twice_changes_nothing(spark, small_dir):
    wh = new_warehouse(spark, small_dir)
    first = rows_of_spark(wh.load_type1_dimension("warranty"))
    second = rows_of_spark(wh.load_type1_dimension("warranty"))
    assert not diff(first, second)
    products_once = wh.load_products("2025-01-01 00:00:00")
    keys_once = {r["product_id"]: r["product_key"] for r in products_once.collect()}
    products_twice = wh.load_products("2025-02-01 00:00:00")
    keys_twice = {r["product_id"]: r["product_key"] for r in products_twice.collect()}
    assert keys_once == keys_twice
    assert products_twice.filter(F.col("created_at") != gold.utc_instant("2025-01-01 00:00:00")).count() == 0


def test_stored_tables_are_found_without_their_catalog_names(spark, small_dir):
    wh = new_warehouse(spark, small_dir)
    wh.load_products("2025-01-01 00:00:00")
    before = {r["product_id"]: (r["product_key"], r["created_at"]) for r in wh.load_products("2025-02-01 00:00:00").collect()}
    # A new process starts with an empty catalog.
    for name in ("gold.products", "silver.products"):
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    after = wh.load_products("2025-03-01 00:00:00").collect()
    assert {r["product_id"]: (r["product_key"], r["created_at"]) for r in after} == before
