"""Bronze to silver: clean and type each dataset, one projection per table.

Silver keeps every bronze row (repeats, null keys and all); deduplication is a gold concern.
The rescue column is dropped and the arrival columns pass through unchanged, because gold uses
them to pick the latest delivery of each key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.rules import (
    day_first_date,
    default_if_blank,
    extract_parenthetical,
    lenient_date,
    lenient_int,
    strip_parenthetical,
    trim_spaces,
)
from strata.operators.columns import lowercase_columns, trim_string_columns
from strata.operators.latest import ARRIVAL_COLUMNS, FILE_NAME, FILE_TIME

RESCUED = "_rescued_data"

SILVER_COLUMNS = {
    "category": ["category_id", "category_name", FILE_NAME, FILE_TIME],
    "products": [
        "product_id",
        "product_name",
        "category_id",
        "launch_date",
        "price",
        "year",
        "product_version",
        FILE_NAME,
        FILE_TIME,
    ],
    "sales": ["sale_id", "sale_date", "store_id", "product_id", "quantity", FILE_NAME, FILE_TIME],
    "stores": ["store_id", "store_name", "city", "country", FILE_NAME, FILE_TIME],
    "warranty": [
        "claim_id",
        "claim_date",
        "sale_id",
        "repair_status",
        "claim_year",
        FILE_NAME,
        FILE_TIME,
    ],
}


def silver_category(bronze: DataFrame) -> DataFrame:
    """Trim outer spaces of category names; ids and everything else stay as delivered."""
    return bronze.select(
        "category_id",
        trim_spaces("category_name").alias("category_name"),
        FILE_NAME,
        FILE_TIME,
    )


def silver_products(bronze: DataFrame) -> DataFrame:
    """Lower-case names, type launch date and price, split the name from its version label."""
    df = lowercase_columns(bronze)
    launch = lenient_date("launch_date")
    return df.select(
        "product_id",
        strip_parenthetical("product_name").alias("product_name"),
        "category_id",
        launch.alias("launch_date"),
        lenient_int("price").alias("price"),
        F.year(launch).alias("year"),
        default_if_blank(extract_parenthetical("product_name")).alias("product_version"),
        FILE_NAME,
        FILE_TIME,
    )


def silver_sales(bronze: DataFrame) -> DataFrame:
    """Type quantity and the day-first sale date; nothing is trimmed or case-folded."""
    return bronze.select(
        "sale_id",
        day_first_date("sale_date").alias("sale_date"),
        "store_id",
        "product_id",
        lenient_int("quantity").alias("quantity"),
        FILE_NAME,
        FILE_TIME,
    )


def silver_stores(bronze: DataFrame) -> DataFrame:
    """Trim every value, lower-case column names, drop the rescue column."""
    df = lowercase_columns(bronze.drop(RESCUED))
    return trim_string_columns(df, keep=ARRIVAL_COLUMNS)


def silver_warranty(bronze: DataFrame) -> DataFrame:
    """Trim every value and derive the claim year; the claim date stays text."""
    trimmed = trim_string_columns(bronze.drop(RESCUED), keep=ARRIVAL_COLUMNS)
    return trimmed.select(
        "claim_id",
        "claim_date",
        "sale_id",
        "repair_status",
        F.year(lenient_date("claim_date")).alias("claim_year"),
        *[c for c in trimmed.columns if c not in ("claim_id", "claim_date", "sale_id", "repair_status")],
    )


SILVER_BUILDERS = {
    "category": silver_category,
    "products": silver_products,
    "sales": silver_sales,
    "stores": silver_stores,
    "warranty": silver_warranty,
}


def build_silver(dataset: str, bronze: DataFrame) -> DataFrame:
    """The silver table of one dataset from its bronze rows."""
    return SILVER_BUILDERS[dataset](bronze)
