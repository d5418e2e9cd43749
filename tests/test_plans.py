"""Physical plans keep the properties that matter on a large cluster."""

import contextlib
import io

import pytest

from strata.plans import reports
from strata.plans.model import RetailModel


def _plan(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


@pytest.fixture(scope="module")
def model(spark, small_dir):
    return RetailModel(spark, small_dir)


REPORTS = [
    "revenue_by_month",
    "revenue_rollup_country_store",
    "top_products_per_category",
    "store_running_revenue",
    "claim_rate_by_product",
    "monthly_active_products",
    "orphan_sales_report",
    "referential_integrity_summary",
    "approx_distinct_products_per_store",
    "claim_status_transitions",
]


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_udf_or_cartesian_product(model, name):
    plan = _plan(getattr(reports, name)(model))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} plans {bad}"


def test_fact_dedup_limits_each_key_before_the_shuffle(model):
    # Sorting whole files before the shuffle took memory that grew with them: sales are dealt by key first.
    plan = _plan(model.sale_rows(), "simple")
    above_exchange, below_exchange = plan.split("Exchange hashpartitioning(sale_id")
    assert "WindowGroupLimit" in above_exchange and above_exchange.count("Sort") == 1
    assert "Sort" not in below_exchange and "Exchange" not in below_exchange


@pytest.mark.parametrize("name", ["claim_status_summary", "orphan_claims_report"])
def test_sales_are_not_broadcast_to_their_claims(model, name):
    plan = _plan(getattr(reports, name)(model), "simple")
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_reports_without_claims_do_not_read_them(model):
    assert "bronze_warranty" not in _plan(reports.revenue_by_month(model))
    assert "bronze_warranty" in _plan(reports.claim_rate_by_product(model))


def test_redelivered_sales_are_shuffled_once(model):
    plan = _plan(reports.redelivered_sales_changes(model), "simple")
    assert "Expand" not in plan and plan.count("Exchange") == 1


def test_filters_and_columns_reach_the_scan(model):
    from pyspark.sql import functions as F

    df = model.silver("sales").filter(F.col("sale_id").isNotNull()).select("sale_id")
    formatted = _plan(df)
    assert "PushedFilters: [IsNotNull(sale_id)]" in formatted
    assert "ReadSchema: struct<sale_id:string>" in formatted
