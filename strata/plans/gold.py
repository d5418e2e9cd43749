"""Silver to gold: type 1 dimensions, the product dimension with surrogate keys, the sales fact.

Every builder here is a pure DataFrame function; storing and merging is done by the callers
(``strata.plans.warehouse`` for batch loads, ``strata.streaming`` for streams).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.rules import lenient_date
from strata.operators.keys import assign_dense_keys
from strata.operators.latest import (
    ARRIVAL_COLUMNS,
    latest_arrival_first,
    latest_per_key,
)
from strata.operators.quality import expect_or_drop, not_null_rules
from strata.operators.scd import type1_merge

# Quality gate of each gold input: its key must not be null.
CATEGORY_RULES = not_null_rules("category_id")
STORES_RULES = not_null_rules("store_id")
WARRANTY_RULES = not_null_rules("claim_id")
PRODUCTS_RULES = not_null_rules("product_id")
SALES_RULES = not_null_rules("sale_id")

DIM_CATEGORY_COLUMNS = ["category_id", "category_name"]
DIM_STORES_COLUMNS = ["store_id", "store_name", "city", "country"]
DIM_WARRANTY_COLUMNS = ["claim_id", "claim_date", "sale_id", "repair_status", "claim_year"]
DIM_PRODUCTS_COLUMNS = [
    "product_key",
    "product_id",
    "product_name",
    "category_id",
    "launch_date",
    "price",
    "year",
    "product_version",
    "created_at",
    "updated_at",
]
FACT_SALES_COLUMNS = [
    "sale_id",
    "product_key",
    "store_id",
    "category_id",
    "claim_id",
    "sale_date",
    "price",
    "quantity",
    "revenue",
]


def utc_instant(value: dt.datetime | str) -> Column:
    """A timestamp literal for a UTC wall-clock time such as '2025-01-01 00:00:00'."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value).cast("timestamp")


def _payload(df: DataFrame, keys: list[str]) -> list[str]:
    return [c for c in df.columns if c not in keys and c not in ARRIVAL_COLUMNS]


def type1_dimension(
    silver: DataFrame,
    key: str,
    rules: dict[str, str],
    stored: DataFrame | None = None,
    sequence: list[Column] | None = None,
) -> DataFrame:
    """Gate ``silver`` by ``rules`` and merge it into ``stored`` (None on first load).

    The result keeps the arrival columns, so later merges can rank stored rows against new ones.
    """
    gated = expect_or_drop(silver, rules)
    return type1_merge(stored, gated, [key], sequence or [], _payload(gated, [key]))


def dim_category(silver: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """One current row per non-null category id, the latest delivery winning."""
    return type1_dimension(silver, "category_id", CATEGORY_RULES, stored)


def dim_stores(silver: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """One current row per non-null store id, the latest delivery winning."""
    return type1_dimension(silver, "store_id", STORES_RULES, stored)


def claim_sequence() -> Column:
    """Sequence of a warranty change: its claim date read by the lenient date rule."""
    return lenient_date("claim_date")


def dim_warranty(silver: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """One row per claim id: the latest claim date wins, ties to the latest delivery."""
    return type1_dimension(silver, "claim_id", WARRANTY_RULES, stored, [claim_sequence()])


def product_changes(silver_products: DataFrame) -> DataFrame:
    """Latest delivered values of each non-null product id, without arrival columns."""
    gated = expect_or_drop(silver_products, PRODUCTS_RULES)
    latest = latest_per_key(gated, ["product_id"], latest_arrival_first(gated, ["product_id"]))
    return latest.drop(*ARRIVAL_COLUMNS)


def load_products(
    stored: DataFrame | None, silver_products: DataFrame, now: dt.datetime | str
) -> DataFrame:
    """Merge silver products into the product dimension at load time ``now``.

    Known products keep their key and ``created_at``, take the delivered values and get
    ``updated_at = now``. New products get dense keys above the stored maximum in ascending
    product id order, with both audit times ``now``. Stored products that did not arrive stay.
    """
    now_col = utc_instant(now)
    changes = product_changes(silver_products)
    value_columns = [c for c in DIM_PRODUCTS_COLUMNS if c in changes.columns]
    if stored is None:
        keyed = assign_dense_keys(changes, "product_id", "product_key", 0)
        return keyed.select(
            "product_key", *value_columns, now_col.alias("created_at"), now_col.alias("updated_at")
        ).select(*DIM_PRODUCTS_COLUMNS)
    max_key = stored.agg(F.max("product_key")).first()[0] or 0
    known = changes.join(
        stored.select("product_id", "product_key", "created_at"), "product_id", "inner"
    ).select("product_key", *value_columns, "created_at", now_col.alias("updated_at"))
    new = changes.join(stored.select("product_id"), "product_id", "left_anti")
    new_keyed = assign_dense_keys(new, "product_id", "product_key", int(max_key)).select(
        "product_key", *value_columns, now_col.alias("created_at"), now_col.alias("updated_at")
    )
    untouched = stored.join(changes.select("product_id"), "product_id", "left_anti")
    return (
        untouched.select(*DIM_PRODUCTS_COLUMNS)
        .unionByName(known.select(*DIM_PRODUCTS_COLUMNS))
        .unionByName(new_keyed.select(*DIM_PRODUCTS_COLUMNS))
    )


def latest_claim_per_sale(warranty_dim: DataFrame) -> DataFrame:
    """(sale_id, claim_id): each sale's claim with the latest claim date, then greatest id."""
    claims = warranty_dim.filter(F.col("sale_id").isNotNull()).select(
        "sale_id", "claim_id", claim_sequence().alias("_claim_day")
    )
    latest = latest_per_key(
        claims,
        ["sale_id"],
        [F.col("_claim_day").desc_nulls_last(), F.col("claim_id").desc_nulls_last()],
    )
    return latest.select("sale_id", "claim_id")


def latest_sale_rows(silver_sales: DataFrame) -> DataFrame:
    """One silver row per non-null sale id: highest sale date, then the latest delivery."""
    gated = expect_or_drop(silver_sales, SALES_RULES)
    order = [F.col("sale_date").desc_nulls_last()] + latest_arrival_first(gated, ["sale_id", "sale_date"])
    return latest_per_key(gated, ["sale_id"], order, seldom_repeated=True)


def fact_rows(
    silver_sales: DataFrame,
    products_dim: DataFrame,
    warranty_dim: DataFrame | None = None,
    claims: DataFrame | None = None,
    with_claims: bool = True,
) -> DataFrame:
    """The sales fact with the winning row's arrival columns kept for later merges.

    Sales and claims are both shuffled by ``sale_id``, so their join reuses that partitioning.
    The product dimension is small next to sales; adaptive execution broadcasts it once its
    real size is known, and otherwise splits the hot products of a skewed sort-merge join.
    Store and category joins are left out: the fact takes ``store_id`` from the sale and
    ``category_id`` from the product, and the dimensions have one row per key, so those joins
    could neither add a column nor change a row. ``claims`` may be given precomputed as
    ``latest_claim_per_sale(warranty_dim)`` when many deliveries join the same claims.
    Without ``with_claims`` there is no ``claim_id``, and claims are not read at all.
    """
    if with_claims and claims is None:
        claims = latest_claim_per_sale(warranty_dim)
    rows = state_sales(latest_sale_rows(silver_sales), products_dim, claims if with_claims else None)
    return rows.drop("product_id")


def state_sales(sales: DataFrame, products_dim: DataFrame, claims: DataFrame | None) -> DataFrame:
    """Fact rows, with their product_id and arrival columns, of sales that have one row each."""
    if claims is not None:
        sales = sales.join(claims, "sale_id", "left")
    products = products_dim.select("product_id", "product_key", "category_id", "price")
    joined = sales.join(products, "product_id", "left")
    return joined.select(
        "sale_id",
        "product_id",
        "product_key",
        "store_id",
        "category_id",
        *(["claim_id"] if claims is not None else []),
        "sale_date",
        "price",
        "quantity",
        (F.col("price").cast("bigint") * F.col("quantity").cast("bigint")).alias("revenue"),
        *ARRIVAL_COLUMNS,
    )


def merge_fact(stored: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Type 1 upsert of fact rows by sale id, sequenced by sale date (nulls lowest).

    On a sequence tie the later delivery wins, and on a full tie the incoming row, so a
    re-run restates revenue at current prices.
    """
    return type1_merge(
        stored, incoming, ["sale_id"], [F.col("sale_date")], ["store_id", "quantity"], seldom_repeated=True
    )
