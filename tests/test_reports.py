"""Reports without DuckDB SQL: approximate answers within their stated error, samples,
and the quarantine list."""

import math

from pyspark.sql import functions as F

from strata.jobs import layers, reports
from strata.plans.model import RetailModel
from tests.compare import rows_of_spark


def test_distinct_products_estimate_within_five_percent(spark, small_dir):
    est = reports.approx_distinct_products_per_store(spark, small_dir)
    fact = RetailModel(spark, small_dir).fact().filter(
        F.col("store_id").isNotNull() & F.col("product_key").isNotNull()
    )
    exact = fact.groupBy("store_id").agg(F.countDistinct("product_key").alias("exact"))
    rows = est.join(exact, "store_id", "full").collect()
    assert rows and all(r["est_products"] is not None and r["exact"] is not None for r in rows)
    for r in rows:
        assert abs(r["est_products"] - r["exact"]) <= math.ceil(0.05 * r["exact"])


def test_quantiles_are_close_in_rank(spark, small_dir):
    got = {r["category_id"]: r for r in reports.approx_quantity_quantiles_by_category(spark, small_dir).collect()}
    fact = RetailModel(spark, small_dir).fact().filter(
        F.col("category_id").isNotNull() & F.col("quantity").isNotNull()
    )
    values = {}
    for r in fact.select("category_id", "quantity").collect():
        values.setdefault(r["category_id"], []).append(r["quantity"])
    assert set(got) == set(values)
    for cat, qs in values.items():
        qs.sort()
        n = len(qs)
        assert got[cat]["n"] == n
        for p, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(p * n)
            positions = [i + 1 for i, q in enumerate(qs) if q == got[cat][col]]
            assert positions and min(abs(r - target) for r in positions) <= 0.01 * n


def test_heavy_hitters_cover_one_percent_products(spark, small_dir):
    got = {r["product_key"]: r["est_sales"] for r in reports.approx_heavy_hitter_products(spark, small_dir).collect()}
    fact = RetailModel(spark, small_dir).fact().filter(F.col("product_key").isNotNull())
    counts = {r["product_key"]: r["n"] for r in fact.groupBy("product_key").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(counts.values())
    for key, n in counts.items():
        if n >= 0.01 * total:
            assert key in got
        if n < 0.005 * total:
            assert key not in got
    for key, est in got.items():
        assert abs(est - counts[key]) <= 0.001 * total


def test_sample_is_reproducible_subset(spark, small_dir):
    first = reports.sample_sales_by_store(spark, small_dir)
    again = reports.sample_sales_by_store(spark, small_dir)
    a = sorted(r["sale_id"] for r in first.collect())
    assert a == sorted(r["sale_id"] for r in again.collect())
    fact = RetailModel(spark, small_dir).fact().filter(F.col("store_id").isNotNull())
    fact_rows = set(rows_of_spark(fact.select(*first.columns)))
    assert all(row in fact_rows for row in rows_of_spark(first))
    assert len(a) == len(set(a))
    n = fact.count()
    assert 0.005 * n <= len(a) <= 0.02 * n


def test_quarantine_lists_every_dropped_row(spark, small_dir):
    dropped = {r["dataset"]: r["rows_dropped"] for r in layers.quality_gate_quarantine(spark, small_dir).collect()}
    listed = reports.quarantined_rows(spark, small_dir).groupBy("dataset").count().collect()
    assert {r["dataset"]: r["count"] for r in listed} == {d: n for d, n in dropped.items() if n}
