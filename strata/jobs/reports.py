"""Report jobs: each builds the lazy star schema over a bronze root and returns one report."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from strata.plans import reports
from strata.plans.model import RetailModel


def _on_model(build: Callable[[RetailModel], DataFrame]):
    def job(spark: SparkSession, bronze_root: str) -> DataFrame:
        return build(RetailModel(spark, bronze_root))

    job.__name__ = build.__name__
    job.__doc__ = build.__doc__
    return job


claim_rate_by_product = _on_model(reports.claim_rate_by_product)
claim_rate_by_category_year = _on_model(reports.claim_rate_by_category_year)
days_to_claim_histogram = _on_model(reports.days_to_claim_histogram)
claim_status_summary = _on_model(reports.claim_status_summary)
sales_with_repeat_claims = _on_model(reports.sales_with_repeat_claims)
claim_status_transitions = _on_model(reports.claim_status_transitions)
claims_before_sale = _on_model(reports.claims_before_sale)
orphan_claims_report = _on_model(reports.orphan_claims_report)
monthly_active_products = _on_model(reports.monthly_active_products)
store_activity_span = _on_model(reports.store_activity_span)
weekday_sales_profile = _on_model(reports.weekday_sales_profile)
revenue_by_month = _on_model(reports.revenue_by_month)
revenue_by_category_month = _on_model(reports.revenue_by_category_month)
revenue_rollup_country_store = _on_model(reports.revenue_rollup_country_store)
top_products_per_category = _on_model(reports.top_products_per_category)
top_stores_per_country = _on_model(reports.top_stores_per_country)
store_running_revenue = _on_model(reports.store_running_revenue)
revenue_anomaly_days = _on_model(reports.revenue_anomaly_days)
category_yoy_growth = _on_model(reports.category_yoy_growth)
product_version_revenue_share = _on_model(reports.product_version_revenue_share)
launch_cohort_sales_90d = _on_model(reports.launch_cohort_sales_90d)
product_first_sale_lag = _on_model(reports.product_first_sale_lag)
approx_distinct_products_per_store = _on_model(reports.approx_distinct_products_per_store)
approx_quantity_quantiles_by_category = _on_model(reports.approx_quantity_quantiles_by_category)
approx_heavy_hitter_products = _on_model(reports.approx_heavy_hitter_products)
product_abc_classes = _on_model(reports.product_abc_classes)
sample_sales_by_store = _on_model(reports.sample_sales_by_store)
category_name_history = _on_model(reports.category_name_history)
product_price_history = _on_model(reports.product_price_history)
late_arrival_profile = _on_model(reports.late_arrival_profile)
redelivered_sales_changes = _on_model(reports.redelivered_sales_changes)
sales_parse_rejects = _on_model(reports.sales_parse_rejects)
orphan_sales_report = _on_model(reports.orphan_sales_report)
referential_integrity_summary = _on_model(reports.referential_integrity_summary)
profile_null_counts = _on_model(reports.profile_null_counts)
profile_duplicate_keys = _on_model(reports.profile_duplicate_key_report)
exact_duplicate_rows = _on_model(reports.exact_duplicate_rows)
data_freshness_by_dataset = _on_model(reports.data_freshness_by_dataset)
peek_rows = _on_model(reports.peek_rows)
quarantined_rows = _on_model(reports.quarantined_rows)
