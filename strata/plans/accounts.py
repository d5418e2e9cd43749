"""What became of every delivered row, and what warranty claims past sales may still bring."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.rules import lenient_date
from strata.operators.latest import FILE_NAME, FILE_TIME, latest_arrival_first, latest_per_key
from strata.operators.quality import expect_or_drop
from strata.plans import gold
from strata.plans.model import RetailModel
from strata.sources.bronze import SILVER_KEYS


def _current_rows(model: RetailModel, dataset: str) -> DataFrame:
    """The rows that the gold tables took, one a key, with the file that each came from."""
    if dataset == "products":
        gated = expect_or_drop(model.silver("products"), gold.PRODUCTS_RULES)
        return latest_per_key(gated, ["product_id"], latest_arrival_first(gated, ["product_id"]))
    return {
        "category": lambda: model.dim_category(with_arrival=True),
        "stores": lambda: model.dim_stores(with_arrival=True),
        "warranty": lambda: model.dim_warranty(with_arrival=True),
        "sales": model.sale_rows,
    }[dataset]()


def delivery_lineage(model: RetailModel) -> DataFrame:
    """Per delivered file: its rows, those without a key, and those that are current or replaced.

    Both counts are added up by file before they are joined, so a join row stands for a file.
    """

    def account(dataset: str) -> DataFrame:
        rows = model.silver(dataset).groupBy(FILE_NAME, FILE_TIME).agg(
            F.count(F.lit(1)).alias("rows"), F.count_if(F.col(SILVER_KEYS[dataset]).isNull()).alias("null_key_rows")
        )
        current = _current_rows(model, dataset).groupBy(FILE_NAME, FILE_TIME).agg(F.count(F.lit(1)).alias("current_rows"))
        return rows.join(current, [FILE_NAME, FILE_TIME], "left").select(
            F.lit(dataset).alias("dataset"), FILE_NAME, FILE_TIME, "rows", "null_key_rows",
            F.coalesce("current_rows", F.lit(0)).alias("current_rows"),
        )

    files = reduce(DataFrame.unionByName, map(account, SILVER_KEYS))
    return files.withColumn("replaced_rows", F.col("rows") - F.col("null_key_rows") - F.col("current_rows"))


def _month_number(day: Column | str) -> Column:
    return F.year(day) * 12 + F.month(day) - 1


def claims_outstanding(model: RetailModel) -> DataFrame:
    """How many claims each month's sales have had, and how many they may still bring.

    Claims are counted by their age in months (a development triangle). What older months' claims
    grew by from one age to the next, taken together, tells how those of younger months will grow.
    Everything after the first two counts has one row a month or a pair of months.
    """
    sales = model.sale_rows().filter("sale_date is not null").select(
        "sale_id", _month_number("sale_date").alias("month")
    )
    claims = model.dim_warranty().select("sale_id", _month_number(lenient_date("claim_date")).alias("claimed"))
    sold = sales.groupBy("month").agg(F.count(F.lit(1)).alias("sales"))
    valued = F.max("month").over(Window.partitionBy())
    sold = sold.withColumn("last_age", valued - F.col("month"))
    aged = claims.filter("claimed is not null").join(sales, "sale_id").groupBy(
        "month", F.greatest(F.lit(0), F.col("claimed") - F.col("month")).alias("age")
    ).agg(F.count(F.lit(1)).alias("new"))

    of_month = Window.partitionBy("month").orderBy("age")
    triangle = (
        sold.select("month", "sales", "last_age", F.explode(F.sequence(F.lit(0), "last_age")).alias("age"))
        .join(aged, ["month", "age"], "left")
        .withColumn("claims", F.coalesce(F.sum("new").over(of_month), F.lit(0)))
        .withColumn("next_claims", F.lead("claims").over(of_month))
    )
    growth = triangle.filter("next_claims is not null").groupBy("age").agg(
        F.coalesce(F.try_divide(F.sum("next_claims"), F.sum("claims")), F.lit(1.0)).alias("factor")
    )
    onward = Window.orderBy("age").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    to_come = growth.select("age", F.product("factor").over(onward).alias("factor"))
    expected = F.col("claims") * F.coalesce("factor", F.lit(1.0))
    label = F.format_string("%04d-%02d", F.floor(F.col("month") / 12), F.col("month") % 12 + 1)
    return triangle.filter("age = last_age").join(to_come, "age", "left").select(
        label.alias("sale_month"), "sales", F.col("claims").alias("claims_to_date"),
        expected.alias("expected_claims"),
        F.greatest(F.lit(0.0), expected - F.col("claims")).alias("outstanding_claims"),
    )
