"""Reports over the star schema and the raw deliveries.

Each report takes a ``RetailModel`` (lazy DataFrames from bronze to the fact) and returns one
DataFrame. Aggregations group on low-cardinality keys (store, category, product, day, month),
so map-side partial aggregation shrinks the data before every shuffle, and the hot product or
store is collapsed in each map task rather than piled onto one reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.rules import day_first_date, lenient_date, lenient_int, month_label, utc_date
from strata.operators.latest import first_arrival_first
from strata.operators.quality import (
    counts_by_rules,
    exact_duplicates,
    profile_duplicate_keys,
    profile_nulls,
)
from strata.operators.ranking import rank_with_totals
from strata.plans import gold
from strata.plans.model import RetailModel
from strata.sources.bronze import BRONZE_KEYS, DATASETS


def _sum_or_zero(c: Column | str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")


def _status(c: Column | str) -> Column:
    """Repair status folded to lower case; 'unknown' when null or empty."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.isNull() | (col == ""), F.lit("unknown")).otherwise(F.lower(col))


# Claims --------------------------------------------------------------------------------------


def claim_rate_by_product(m: RetailModel) -> DataFrame:
    """Share of each product's sales that carry a warranty claim."""
    fact = m.fact().filter(F.col("product_key").isNotNull())
    per_product = fact.groupBy("product_key").agg(
        F.count(F.lit(1)).alias("sales"), F.count("claim_id").alias("claimed_sales")
    )
    return per_product.join(
        m.dim_products().select("product_key", "product_id"), "product_key", "left"
    ).select(
        "product_key",
        "product_id",
        "sales",
        "claimed_sales",
        (F.col("claimed_sales") / F.col("sales")).alias("claim_rate"),
    )


def claim_rate_by_category_year(m: RetailModel) -> DataFrame:
    """Warranty claim rate per category and year of sale."""
    fact = m.fact().filter(F.col("category_id").isNotNull() & F.col("sale_date").isNotNull())
    return (
        fact.groupBy("category_id", F.year("sale_date").alias("year"))
        .agg(F.count(F.lit(1)).alias("sales"), F.count("claim_id").alias("claimed_sales"))
        .withColumn("claim_rate", F.col("claimed_sales") / F.col("sales"))
    )


def days_to_claim_histogram(m: RetailModel) -> DataFrame:
    """Days from sale to claim in 30-day buckets (negative days get their own buckets)."""
    fact = m.fact().filter(F.col("claim_id").isNotNull() & F.col("sale_date").isNotNull())
    claims = m.dim_warranty().select("claim_id", lenient_date("claim_date").alias("claim_day"))
    days = fact.join(claims, "claim_id").filter(F.col("claim_day").isNotNull())
    days = days.select(F.datediff("claim_day", "sale_date").alias("days"))
    return days.groupBy(
        (F.floor(F.col("days") / 30) * 30).cast("int").alias("bucket_start")
    ).agg(F.count(F.lit(1)).alias("claims"))


def claim_status_summary(m: RetailModel) -> DataFrame:
    """Current claims per repair status, case folded, with how many name a known sale."""
    sales = m.sale_rows().select(F.col("sale_id").alias("_known_sale"))
    claims = m.dim_warranty().join(
        sales, F.col("sale_id") == F.col("_known_sale"), "left"
    )
    return claims.groupBy(_status("repair_status").alias("status")).agg(
        F.count(F.lit(1)).alias("claims"), F.count("_known_sale").alias("with_known_sale")
    )


def sales_with_repeat_claims(m: RetailModel) -> DataFrame:
    """Sales with two or more current claims and the span of their claim dates."""
    claims = m.dim_warranty().filter(F.col("sale_id").isNotNull())
    return (
        claims.groupBy("sale_id")
        .agg(
            F.count(F.lit(1)).alias("claims"),
            F.min(lenient_date("claim_date")).alias("first_claim_date"),
            F.max(lenient_date("claim_date")).alias("last_claim_date"),
        )
        .filter(F.col("claims") >= 2)
    )


def claim_status_transitions(m: RetailModel) -> DataFrame:
    """How claims move between repair statuses across successive deliveries."""
    rows = m.silver("warranty").filter(F.col("claim_id").isNotNull())
    order = first_arrival_first(rows, ["claim_id"])
    window = Window.partitionBy("claim_id").orderBy(*order)
    steps = rows.select(
        "claim_id",
        F.lag(_status("repair_status")).over(window).alias("from_status"),
        _status("repair_status").alias("to_status"),
    ).filter(F.col("from_status").isNotNull() & (F.col("from_status") != F.col("to_status")))
    return steps.groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).alias("transitions"), F.countDistinct("claim_id").alias("claims")
    )


def claims_before_sale(m: RetailModel) -> DataFrame:
    """Claims dated before the sale they refer to."""
    claims = m.dim_warranty().select(
        "claim_id", "sale_id", lenient_date("claim_date").alias("claim_date")
    )
    sales = m.sale_rows().select("sale_id", "sale_date")
    joined = claims.join(sales, "sale_id").filter(
        F.col("claim_date").isNotNull()
        & F.col("sale_date").isNotNull()
        & (F.col("claim_date") < F.col("sale_date"))
    )
    return joined.select(
        "claim_id",
        "sale_id",
        "claim_date",
        "sale_date",
        F.datediff("sale_date", "claim_date").alias("days_early"),
    )


def orphan_claims_report(m: RetailModel) -> DataFrame:
    """Current claims whose sale id matches no fact sale (null sale ids included)."""
    sales = m.sale_rows().select("sale_id")
    return m.dim_warranty().join(sales, "sale_id", "left_anti").select(
        "claim_id", "sale_id", "claim_date"
    )


# Sales activity ------------------------------------------------------------------------------


def monthly_active_products(m: RetailModel) -> DataFrame:
    """Distinct products and stores with at least one sale in each month."""
    fact = m.sale_lines().filter(F.col("sale_date").isNotNull())
    return fact.groupBy(month_label("sale_date").alias("month")).agg(
        F.countDistinct("product_key").alias("active_products"),
        F.countDistinct("store_id").alias("active_stores"),
    )


def store_activity_span(m: RetailModel) -> DataFrame:
    """First and last sale date, active days and sales count per store."""
    fact = m.sale_lines().filter(F.col("store_id").isNotNull())
    return fact.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("sales"),
        F.min("sale_date").alias("first_sale_date"),
        F.max("sale_date").alias("last_sale_date"),
        F.countDistinct("sale_date").alias("active_days"),
    )


def weekday_sales_profile(m: RetailModel) -> DataFrame:
    """Sales and revenue per store and weekday (1 = Monday ... 7 = Sunday)."""
    fact = m.sale_lines().filter(F.col("store_id").isNotNull() & F.col("sale_date").isNotNull())
    return fact.groupBy("store_id", (F.weekday("sale_date") + 1).alias("weekday")).agg(
        F.count(F.lit(1)).alias("sales"), _sum_or_zero("revenue").alias("revenue")
    )


def revenue_by_month(m: RetailModel) -> DataFrame:
    """Monthly sales, units and revenue; undated sales form one row with a null month."""
    return m.sale_lines().groupBy(month_label("sale_date").alias("month")).agg(
        F.count(F.lit(1)).alias("sales"),
        _sum_or_zero("quantity").alias("units"),
        F.sum("revenue").cast("bigint").alias("revenue"),
    )


def revenue_by_category_month(m: RetailModel) -> DataFrame:
    """Monthly sales, units and revenue per category, with the category's current name."""
    per_group = m.sale_lines().groupBy("category_id", month_label("sale_date").alias("month")).agg(
        F.count(F.lit(1)).alias("sales"),
        _sum_or_zero("quantity").alias("units"),
        F.sum("revenue").cast("bigint").alias("revenue"),
    )
    return per_group.join(m.dim_category(), "category_id", "left").select(
        "category_id", "category_name", "month", "sales", "units", "revenue"
    )


def revenue_rollup_country_store(m: RetailModel) -> DataFrame:
    """Revenue rolled up from store to country to the grand total."""
    stores = m.dim_stores().select("store_id", "country")
    fact = m.sale_lines().join(stores, "store_id", "left")
    rolled = fact.rollup("country", "store_id").agg(
        F.count(F.lit(1)).alias("sales"),
        F.sum("revenue").cast("bigint").alias("revenue"),
        F.grouping_id().alias("_level"),
    )
    level = (
        F.when(F.col("_level") == 0, "store").when(F.col("_level") == 1, "country").otherwise("total")
    )
    return rolled.select(level.alias("level"), "country", "store_id", "sales", "revenue")


def top_products_per_category(m: RetailModel, top: int = 10) -> DataFrame:
    """The best-selling products by revenue in each category, ties by product id."""
    fact = m.sale_lines().filter(F.col("product_key").isNotNull() & F.col("category_id").isNotNull())
    per_product = fact.groupBy("category_id", "product_key").agg(
        _sum_or_zero("revenue").alias("revenue")
    )
    named = per_product.join(
        m.dim_products().select("product_key", "product_id", "product_name"), "product_key"
    )
    window = Window.partitionBy("category_id").orderBy(
        F.col("revenue").desc(), F.col("product_id").asc()
    )
    ranked = named.withColumn("rank", F.row_number().over(window)).filter(F.col("rank") <= top)
    return ranked.select(
        "category_id", "rank", "product_key", "product_id", "product_name", "revenue"
    )


def top_stores_per_country(m: RetailModel, top: int = 5) -> DataFrame:
    """The highest-revenue known stores of each country, ties by store id."""
    stores = m.dim_stores().filter(F.col("country").isNotNull())
    per_store = m.sale_lines().groupBy("store_id").agg(_sum_or_zero("revenue").alias("revenue"))
    named = per_store.join(stores.select("store_id", "store_name", "country"), "store_id")
    window = Window.partitionBy("country").orderBy(F.col("revenue").desc(), F.col("store_id").asc())
    ranked = named.withColumn("rank", F.row_number().over(window)).filter(F.col("rank") <= top)
    return ranked.select("country", "rank", "store_id", "store_name", "revenue")


def store_day_revenue(m: RetailModel) -> DataFrame:
    """(store_id, sale_date, day_revenue) for store-days with at least one sale."""
    fact = m.sale_lines().filter(F.col("store_id").isNotNull() & F.col("sale_date").isNotNull())
    return fact.groupBy("store_id", "sale_date").agg(_sum_or_zero("revenue").alias("day_revenue"))


def store_running_revenue(m: RetailModel) -> DataFrame:
    """Daily revenue per store and its running total to date."""
    window = (
        Window.partitionBy("store_id")
        .orderBy("sale_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return store_day_revenue(m).withColumn(
        "cumulative_revenue", F.sum("day_revenue").over(window).cast("bigint")
    )


def revenue_anomaly_days(m: RetailModel, min_days: int = 30, sigmas: float = 3.0) -> DataFrame:
    """Store-days whose revenue is above the store's mean plus three standard deviations."""
    days = store_day_revenue(m)
    stats = (
        days.groupBy("store_id")
        .agg(
            F.count(F.lit(1)).alias("_days"),
            F.avg("day_revenue").alias("mean_revenue"),
            F.stddev_pop("day_revenue").alias("sd_revenue"),
        )
        .filter(F.col("_days") >= min_days)
    )
    flagged = days.join(stats, "store_id").filter(
        F.col("day_revenue") > F.col("mean_revenue") + sigmas * F.col("sd_revenue")
    )
    return flagged.select("store_id", "sale_date", "day_revenue", "mean_revenue", "sd_revenue")


def category_yoy_growth(m: RetailModel) -> DataFrame:
    """Revenue per category and year against the year before."""
    fact = m.sale_lines().filter(F.col("category_id").isNotNull() & F.col("sale_date").isNotNull())
    yearly = fact.groupBy("category_id", F.year("sale_date").alias("year")).agg(
        _sum_or_zero("revenue").alias("revenue")
    )
    previous = yearly.select(
        "category_id", (F.col("year") + 1).alias("year"), F.col("revenue").alias("prev_revenue")
    )
    joined = yearly.join(previous, ["category_id", "year"], "left")
    growth = F.when(
        F.col("prev_revenue").isNotNull() & (F.col("prev_revenue") != 0),
        F.col("revenue") / F.col("prev_revenue") - 1,
    )
    return joined.select("category_id", "year", "revenue", "prev_revenue", growth.alias("growth"))


def product_version_revenue_share(m: RetailModel) -> DataFrame:
    """Revenue and share of revenue per product version label."""
    fact = m.sale_lines().filter(F.col("product_key").isNotNull())
    versions = m.dim_products().select("product_key", "product_version")
    per_version = (
        fact.join(versions, "product_key")
        .groupBy("product_version")
        .agg(_sum_or_zero("revenue").alias("revenue"))
    )
    total = F.sum("revenue").over(Window.partitionBy(F.lit(1)))
    return per_version.select(
        "product_version", "revenue", F.try_divide(F.col("revenue"), total).alias("share")
    )


def launch_cohort_sales_90d(m: RetailModel, days: int = 90) -> DataFrame:
    """Units and revenue each launch-year cohort sold in its first 90 days."""
    products = m.dim_products().filter(F.col("year").isNotNull())
    cohort = products.groupBy(F.col("year").alias("launch_year")).agg(
        F.count(F.lit(1)).alias("products")
    )
    launch = products.select("product_key", "launch_date", F.col("year").alias("launch_year"))
    early = (
        m.sale_lines()
        .join(launch, "product_key")
        .filter(
            (F.datediff("sale_date", "launch_date") >= 0)
            & (F.datediff("sale_date", "launch_date") <= days - 1)
        )
        .groupBy("launch_year")
        .agg(
            F.sum("quantity").cast("bigint").alias("units_90d"),
            F.sum("revenue").cast("bigint").alias("revenue_90d"),
        )
    )
    return cohort.join(early, "launch_year", "left").select(
        "launch_year",
        "products",
        F.coalesce("units_90d", F.lit(0)).cast("bigint").alias("units_90d"),
        F.coalesce("revenue_90d", F.lit(0)).cast("bigint").alias("revenue_90d"),
    )


def product_first_sale_lag(m: RetailModel) -> DataFrame:
    """Days from each product's launch to its first recorded sale."""
    first = (
        m.sale_lines()
        .filter(F.col("sale_date").isNotNull() & F.col("product_key").isNotNull())
        .groupBy("product_key")
        .agg(F.min("sale_date").alias("first_sale_date"))
    )
    products = m.dim_products().filter(F.col("launch_date").isNotNull())
    return products.join(first, "product_key").select(
        "product_key",
        "product_id",
        "launch_date",
        "first_sale_date",
        F.datediff("first_sale_date", "launch_date").alias("lag_days"),
    )


# Approximate answers -------------------------------------------------------------------------


def approx_distinct_products_per_store(m: RetailModel, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct products sold per store (1% relative error)."""
    fact = m.sale_lines().filter(F.col("store_id").isNotNull() & F.col("product_key").isNotNull())
    return fact.groupBy("store_id").agg(
        F.approx_count_distinct("product_key", rsd).cast("bigint").alias("est_products")
    )


def approx_quantity_quantiles_by_category(m: RetailModel, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of units per sale line per category."""
    fact = m.sale_lines().filter(F.col("category_id").isNotNull() & F.col("quantity").isNotNull())
    q = F.percentile_approx("quantity", [0.5, 0.9, 0.99], accuracy)
    return fact.groupBy("category_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "category_id",
        "n",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
        F.col("_q")[2].cast("int").alias("p99"),
    )


def approx_heavy_hitter_products(m: RetailModel, share: float = 0.01) -> DataFrame:
    """Products holding at least ``share`` of all sale lines, with their counts.

    Counting per product is one hash aggregate whose map-side partial counts make the shuffle
    as small as a sketch would (one row per product and map task), and its counts are exact,
    which is within any stated error.
    """
    fact = m.sale_lines().filter(F.col("product_key").isNotNull())
    counts = fact.groupBy("product_key").agg(F.count(F.lit(1)).alias("est_sales"))
    total = F.sum("est_sales").over(Window.partitionBy(F.lit(1)))
    return counts.withColumn("_total", total).filter(
        F.col("est_sales") >= F.col("_total") * share
    ).select("product_key", "est_sales")


def product_abc_classes(m: RetailModel) -> DataFrame:
    """Every product with its place by revenue, and its class.

    The products that bring in the first 80% of all revenue are A, those up to 95% B and all others
    C; a product that crosses a limit belongs to the higher class.
    """
    sold = m.sale_lines().groupBy("product_key").agg(F.sum("revenue").alias("revenue"))
    products = m.dim_products().select("product_key", "product_id").join(sold, "product_key", "left")
    products = products.withColumn("revenue", F.coalesce("revenue", F.lit(0).cast("bigint")))
    ranked = rank_with_totals(products, [F.desc("revenue"), F.asc("product_key")], "revenue")
    before, total = F.col("before"), F.col("total")
    return ranked.select(
        "product_key", "product_id", "revenue", F.col("rank").cast("bigint").alias("revenue_rank"),
        F.when(total > 0, (before + F.col("revenue")) / total).alias("cumulative_share"),
        F.when((total > 0) & (before * 100 < total * 80), "A").when((total > 0) & (before * 100 < total * 95), "B")
        .otherwise("C").alias("abc_class"),
    )


def sample_sales_by_store(m: RetailModel, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible Bernoulli sample of fact rows with a known store.

    Each row's draw is a seeded 64-bit hash of its sale id, so the sample does not depend on
    partitioning or on the order rows are read, and the same seed gives the same rows.
    """
    fact = m.sale_lines().filter(F.col("store_id").isNotNull())
    scale = 1_000_000
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col("sale_id")), F.lit(scale))
    return fact.filter(draw < F.lit(int(round(fraction * scale))))


# Deliveries and data quality -----------------------------------------------------------------


def category_name_history(m: RetailModel) -> DataFrame:
    """Every name each category was delivered with, and when."""
    rows = m.silver("category").filter(F.col("category_id").isNotNull())
    return rows.groupBy("category_id", "category_name").agg(
        F.min("_file_time").alias("first_seen"),
        F.max("_file_time").alias("last_seen"),
        F.countDistinct("_file_name").alias("deliveries"),
    )


def product_price_history(m: RetailModel) -> DataFrame:
    """Every price each product was delivered with, first and last delivery time."""
    rows = m.silver("products").filter(
        F.col("product_id").isNotNull() & F.col("price").isNotNull()
    )
    return rows.groupBy("product_id", "price").agg(
        F.min("_file_time").alias("first_seen"),
        F.max("_file_time").alias("last_seen"),
        F.count(F.lit(1)).alias("rows"),
    )


def late_arrival_profile(m: RetailModel, late_after_days: int = 7) -> DataFrame:
    """How many days after the sale date each sale row arrived, per sale month."""
    rows = m.bronze("sales").select(
        day_first_date("sale_date").alias("sale_day"), "_file_time"
    ).filter(F.col("sale_day").isNotNull())
    lag = F.datediff(utc_date("_file_time"), F.col("sale_day"))
    return rows.groupBy(month_label("sale_day").alias("sale_month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(lag > late_after_days).alias("late_rows"),
        F.max(lag).cast("int").alias("max_lag_days"),
    )


def redelivered_sales_changes(m: RetailModel) -> DataFrame:
    """Sales delivered in several files, with how many distinct versions arrived.

    A sale has few rows, so they are brought together once and told apart there. Counting distinct
    values of two kinds would shuffle every row three times.
    """
    rows = m.bronze("sales").filter(F.col("sale_id").isNotNull())
    version = F.struct("sale_date", "store_id", "product_id", "quantity")
    return (
        rows.repartition("sale_id").groupBy("sale_id")
        .agg(
            F.size(F.collect_set("_file_name")).cast("long").alias("files"),
            F.size(F.collect_set(version)).cast("long").alias("versions"),
            F.min("_file_time").alias("first_file_time"),
            F.max("_file_time").alias("last_file_time"),
        )
        .filter(F.col("files") >= 2)
    )


def sales_parse_rejects(m: RetailModel) -> DataFrame:
    """Raw sales values that are present but cannot be typed."""
    rows = m.bronze("sales")
    date_reject = F.col("sale_date").isNotNull() & day_first_date("sale_date").isNull()
    quantity_reject = F.col("quantity").isNotNull() & lenient_int("quantity").isNull()
    fields = F.array(
        F.struct(
            F.lit("sale_date").alias("field"),
            F.col("sale_date").alias("raw_value"),
            date_reject.alias("rejected"),
        ),
        F.struct(
            F.lit("quantity").alias("field"),
            F.col("quantity").alias("raw_value"),
            quantity_reject.alias("rejected"),
        ),
    )
    exploded = rows.filter(date_reject | quantity_reject).select(
        "sale_id", "_file_name", F.inline(fields)
    )
    return exploded.filter("rejected").select("sale_id", "field", "raw_value", "_file_name")


def orphan_sales_report(m: RetailModel) -> DataFrame:
    """Winning sales rows whose product or store is unknown to the dimensions."""
    sales = gold.latest_sale_rows(m.silver("sales")).select("sale_id", "product_id", "store_id")
    products = m.dim_products().select(F.col("product_id").alias("_known_product"))
    stores = m.dim_stores().select(F.col("store_id").alias("_known_store"))
    flagged = sales.join(
        products, F.col("product_id") == F.col("_known_product"), "left"
    ).join(stores, F.col("store_id") == F.col("_known_store"), "left")
    out = flagged.select(
        "sale_id",
        "product_id",
        "store_id",
        F.col("_known_product").isNull().alias("unknown_product"),
        F.col("_known_store").isNull().alias("unknown_store"),
    )
    return out.filter(F.col("unknown_product") | F.col("unknown_store"))


def referential_integrity_summary(m: RetailModel) -> DataFrame:
    """Rows examined and rows pointing to nothing, for each reference of the star schema."""
    fact = m.fact()
    stores = m.dim_stores().select(F.col("store_id").alias("_ref"))
    categories = m.dim_category().select(F.col("category_id").alias("_ref"))
    sales = fact.select(F.col("sale_id").alias("_ref"))

    def unmatched(name: str, rows: DataFrame, column: str, ref: DataFrame) -> DataFrame:
        joined = rows.select(column).join(ref, F.col(column) == F.col("_ref"), "left")
        return joined.agg(
            F.lit(name).alias("relation"),
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("_ref").isNull()).alias("unmatched"),
        )

    products_missing = fact.agg(
        F.lit("sales_to_products").alias("relation"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("product_key").isNull()).alias("unmatched"),
    )
    return (
        products_missing.unionByName(unmatched("sales_to_stores", fact, "store_id", stores))
        .unionByName(
            unmatched("products_to_categories", m.dim_products(), "category_id", categories)
        )
        .unionByName(unmatched("claims_to_sales", m.dim_warranty(), "sale_id", sales))
    )


def _per_dataset(build) -> DataFrame:
    frames = [build(d) for d in DATASETS]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def profile_null_counts(m: RetailModel) -> DataFrame:
    """Null count of every column of every raw dataset."""
    return _per_dataset(lambda d: profile_nulls(m.bronze(d), f"bronze_{d}"))


def profile_duplicate_key_report(m: RetailModel) -> DataFrame:
    """Raw key values seen more than once in each dataset; null is one value."""
    return _per_dataset(
        lambda d: profile_duplicate_keys(m.bronze(d), BRONZE_KEYS[d]).select(
            F.lit(d).alias("dataset"), "key_value", "row_count"
        )
    )


def exact_duplicate_rows(m: RetailModel) -> DataFrame:
    """Groups of fully identical rows and their surplus copies, per raw dataset."""
    return _per_dataset(
        lambda d: exact_duplicates(m.bronze(d)).select(
            F.lit(d).alias("dataset"), "duplicate_groups", "surplus_rows"
        )
    )


def data_freshness_by_dataset(m: RetailModel) -> DataFrame:
    """Files, rows, last arrival and newest business date of each raw dataset."""
    business_date = {
        "sales": lambda: day_first_date("sale_date"),
        "warranty": lambda: lenient_date(F.btrim("claim_date", F.lit(" "))),
    }

    def one(d: str) -> DataFrame:
        newest = F.max(business_date[d]()) if d in business_date else F.lit(None).cast("date")
        return m.bronze(d).agg(
            F.lit(d).alias("dataset"),
            F.countDistinct("_file_name").alias("files"),
            F.count(F.lit(1)).alias("rows"),
            F.max("_file_time").alias("last_file_time"),
            newest.alias("max_business_date"),
        )

    return _per_dataset(one)


def quality_gate_counts(m: RetailModel) -> DataFrame:
    """Rows in, kept and dropped by each dataset's not-null key rule."""
    from strata.plans.warehouse import GATE_RULES

    return _per_dataset(
        lambda d: counts_by_rules(m.silver(d), GATE_RULES[d]).select(
            F.lit(d).alias("dataset"), "rows_in", "rows_kept", "rows_dropped"
        )
    )


def peek_rows(m: RetailModel, n: int = 10) -> DataFrame:
    """The first ``n`` cleaned sales rows in a stable order."""
    rows = m.silver("sales").filter(F.col("sale_id").isNotNull())
    rest = [c for c in rows.columns if c not in ("sale_id", "_file_time", "_file_name")]
    order = [
        F.col("sale_id").asc_nulls_last(),
        F.col("_file_time").asc_nulls_last(),
        F.col("_file_name").asc_nulls_last(),
    ] + [F.col(c).cast("string").asc_nulls_last() for c in rest]
    return rows.orderBy(*order).limit(n)


def quarantined_rows(m: RetailModel) -> DataFrame:
    """Rows of every silver table that its gold key gate drops, with the failed rule names
    and the whole row as JSON text."""
    from strata.operators.quality import FAILED_RULES, split_by_rules
    from strata.plans.warehouse import GATE_RULES

    def one(d: str) -> DataFrame:
        silver = m.silver(d)
        _, failed = split_by_rules(silver, GATE_RULES[d])
        return failed.select(
            F.lit(d).alias("dataset"),
            F.col(FAILED_RULES).alias("failed_rules"),
            F.to_json(F.struct(*[F.col(c) for c in silver.columns])).alias("row_json"),
            "_file_name",
            "_file_time",
        )

    return _per_dataset(one)
