"""DuckDB SQL stating what each report in ``strata.plans.reports`` returns.

Each constant selects from the shared star-schema chain of ``star_sql`` over the bronze tables
registered as views named ``bronze_<dataset>``.
"""

from strata.plans.star_sql import _date_rule, _day_first, _int_rule, with_star

_STATUS = "CASE WHEN repair_status IS NULL OR repair_status = '' THEN 'unknown' ELSE lower(repair_status) END"

CLAIM_RATE_BY_PRODUCT_SQL = with_star("""
SELECT f.product_key, p.product_id, count(*) AS sales, count(f.claim_id) AS claimed_sales,
       count(f.claim_id) / count(*) AS claim_rate
FROM fact_sales f LEFT JOIN dim_products p USING (product_key)
WHERE f.product_key IS NOT NULL GROUP BY ALL
""")

CLAIM_RATE_BY_CATEGORY_YEAR_SQL = with_star("""
SELECT category_id, CAST(year(sale_date) AS INTEGER) AS year, count(*) AS sales,
       count(claim_id) AS claimed_sales, count(claim_id) / count(*) AS claim_rate
FROM fact_sales WHERE category_id IS NOT NULL AND sale_date IS NOT NULL GROUP BY ALL
""")

DAYS_TO_CLAIM_HISTOGRAM_SQL = with_star(f"""
SELECT CAST(30 * floor((d - f.sale_date) / 30) AS INTEGER) AS bucket_start, count(*) AS claims
FROM fact_sales f
JOIN (SELECT claim_id, {_date_rule('claim_date')} AS d FROM dim_warranty) w USING (claim_id)
WHERE f.sale_date IS NOT NULL AND w.d IS NOT NULL GROUP BY 1
""")

CLAIM_STATUS_SUMMARY_SQL = with_star(f"""
SELECT {_STATUS} AS status, count(*) AS claims, count(f.sale_id) AS with_known_sale
FROM dim_warranty w LEFT JOIN (SELECT sale_id FROM fact_sales) f USING (sale_id) GROUP BY 1
""")

SALES_WITH_REPEAT_CLAIMS_SQL = with_star(f"""
SELECT sale_id, count(*) AS claims, min({_date_rule('claim_date')}) AS first_claim_date,
       max({_date_rule('claim_date')}) AS last_claim_date
FROM dim_warranty WHERE sale_id IS NOT NULL GROUP BY sale_id HAVING count(*) >= 2
""")

CLAIM_STATUS_TRANSITIONS_SQL = with_star(f"""
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT claim_id) AS claims FROM (
  SELECT claim_id, lag({_STATUS}) OVER (PARTITION BY claim_id ORDER BY _file_time ASC NULLS FIRST,
           _file_name ASC NULLS FIRST, claim_date ASC NULLS FIRST, sale_id ASC NULLS FIRST,
           repair_status ASC NULLS FIRST, CAST(claim_year AS VARCHAR) ASC NULLS FIRST) AS from_status,
         {_STATUS} AS to_status
  FROM silver_warranty WHERE claim_id IS NOT NULL)
WHERE from_status IS NOT NULL AND from_status <> to_status GROUP BY ALL
""")

CLAIMS_BEFORE_SALE_SQL = with_star(f"""
SELECT claim_id, sale_id, claim_date, sale_date, CAST(sale_date - claim_date AS INTEGER) AS days_early
FROM (SELECT claim_id, sale_id, {_date_rule('claim_date')} AS claim_date FROM dim_warranty) w
JOIN (SELECT sale_id, sale_date FROM fact_sales) f USING (sale_id)
WHERE claim_date IS NOT NULL AND sale_date IS NOT NULL AND claim_date < sale_date
""")

ORPHAN_CLAIMS_REPORT_SQL = with_star("""
SELECT claim_id, sale_id, claim_date FROM dim_warranty w
WHERE NOT EXISTS (SELECT 1 FROM fact_sales f WHERE f.sale_id = w.sale_id)
""")

MONTHLY_ACTIVE_PRODUCTS_SQL = with_star("""
SELECT strftime(sale_date, '%Y-%m') AS month, count(DISTINCT product_key) AS active_products,
       count(DISTINCT store_id) AS active_stores
FROM fact_sales WHERE sale_date IS NOT NULL GROUP BY 1
""")

STORE_ACTIVITY_SPAN_SQL = with_star("""
SELECT store_id, count(*) AS sales, min(sale_date) AS first_sale_date,
       max(sale_date) AS last_sale_date, count(DISTINCT sale_date) AS active_days
FROM fact_sales WHERE store_id IS NOT NULL GROUP BY 1
""")

WEEKDAY_SALES_PROFILE_SQL = with_star("""
SELECT store_id, CAST(isodow(sale_date) AS INTEGER) AS weekday, count(*) AS sales,
       CAST(coalesce(sum(revenue), 0) AS BIGINT) AS revenue
FROM fact_sales WHERE store_id IS NOT NULL AND sale_date IS NOT NULL GROUP BY ALL
""")

REVENUE_BY_MONTH_SQL = with_star("""
SELECT strftime(sale_date, '%Y-%m') AS month, count(*) AS sales,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units, CAST(sum(revenue) AS BIGINT) AS revenue
FROM fact_sales GROUP BY 1
""")

REVENUE_BY_CATEGORY_MONTH_SQL = with_star("""
SELECT g.category_id, c.category_name, g.month, g.sales, g.units, g.revenue FROM (
  SELECT category_id, strftime(sale_date, '%Y-%m') AS month, count(*) AS sales,
         CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units, CAST(sum(revenue) AS BIGINT) AS revenue
  FROM fact_sales GROUP BY 1, 2) g
LEFT JOIN dim_category c ON g.category_id = c.category_id
""")

REVENUE_ROLLUP_COUNTRY_STORE_SQL = with_star("""
SELECT CASE grouping(country, store_id) WHEN 0 THEN 'store' WHEN 1 THEN 'country' ELSE 'total' END
         AS level, country, store_id, count(*) AS sales, CAST(sum(revenue) AS BIGINT) AS revenue
FROM fact_sales f LEFT JOIN (SELECT store_id, country FROM dim_stores) s USING (store_id)
GROUP BY ROLLUP (country, store_id)
""")

TOP_PRODUCTS_PER_CATEGORY_SQL = with_star("""
SELECT category_id, CAST(rank AS INTEGER) AS rank, product_key, product_id, product_name, revenue FROM (
  SELECT g.category_id, g.product_key, p.product_id, p.product_name, g.revenue,
         row_number() OVER (PARTITION BY g.category_id ORDER BY g.revenue DESC, p.product_id) AS rank
  FROM (SELECT category_id, product_key, CAST(coalesce(sum(revenue), 0) AS BIGINT) AS revenue
        FROM fact_sales WHERE product_key IS NOT NULL AND category_id IS NOT NULL GROUP BY 1, 2) g
  JOIN dim_products p USING (product_key))
WHERE rank <= 10
""")

TOP_STORES_PER_COUNTRY_SQL = with_star("""
SELECT country, CAST(rank AS INTEGER) AS rank, store_id, store_name, revenue FROM (
  SELECT s.country, g.store_id, s.store_name, g.revenue,
         row_number() OVER (PARTITION BY s.country ORDER BY g.revenue DESC, g.store_id) AS rank
  FROM (SELECT store_id, CAST(coalesce(sum(revenue), 0) AS BIGINT) AS revenue
        FROM fact_sales GROUP BY 1) g
  JOIN dim_stores s USING (store_id) WHERE s.country IS NOT NULL)
WHERE rank <= 5
""")

_STORE_DAYS = """
  SELECT store_id, sale_date, CAST(coalesce(sum(revenue), 0) AS BIGINT) AS day_revenue
  FROM fact_sales WHERE store_id IS NOT NULL AND sale_date IS NOT NULL GROUP BY 1, 2
"""

STORE_RUNNING_REVENUE_SQL = with_star(f"""
SELECT store_id, sale_date, day_revenue,
       CAST(sum(day_revenue) OVER (PARTITION BY store_id ORDER BY sale_date
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_revenue
FROM ({_STORE_DAYS})
""")

REVENUE_ANOMALY_DAYS_SQL = with_star(f"""
SELECT d.store_id, d.sale_date, d.day_revenue, s.mean_revenue, s.sd_revenue
FROM ({_STORE_DAYS}) d
JOIN (SELECT store_id, avg(day_revenue) AS mean_revenue, stddev_pop(day_revenue) AS sd_revenue
      FROM ({_STORE_DAYS}) GROUP BY 1 HAVING count(*) >= 30) s USING (store_id)
WHERE d.day_revenue > s.mean_revenue + 3 * s.sd_revenue
""")

CATEGORY_YOY_GROWTH_SQL = with_star("""
SELECT y.category_id, y.year, y.revenue, p.revenue AS prev_revenue,
       CASE WHEN p.revenue <> 0 THEN y.revenue / p.revenue - 1 END AS growth
FROM (SELECT category_id, CAST(year(sale_date) AS INTEGER) AS year,
             CAST(coalesce(sum(revenue), 0) AS BIGINT) AS revenue
      FROM fact_sales WHERE category_id IS NOT NULL AND sale_date IS NOT NULL GROUP BY 1, 2) y
LEFT JOIN (SELECT category_id, CAST(year(sale_date) AS INTEGER) AS year,
                  CAST(coalesce(sum(revenue), 0) AS BIGINT) AS revenue
           FROM fact_sales WHERE category_id IS NOT NULL AND sale_date IS NOT NULL GROUP BY 1, 2) p
  ON p.category_id = y.category_id AND p.year = y.year - 1
""")

PRODUCT_VERSION_REVENUE_SHARE_SQL = with_star("""
SELECT product_version, revenue, revenue / sum(revenue) OVER () AS share FROM (
  SELECT p.product_version, CAST(coalesce(sum(f.revenue), 0) AS BIGINT) AS revenue
  FROM fact_sales f JOIN dim_products p USING (product_key)
  WHERE f.product_key IS NOT NULL GROUP BY 1)
""")

LAUNCH_COHORT_SALES_90D_SQL = with_star("""
SELECT c.launch_year, c.products, CAST(coalesce(e.units, 0) AS BIGINT) AS units_90d,
       CAST(coalesce(e.revenue, 0) AS BIGINT) AS revenue_90d
FROM (SELECT year AS launch_year, count(*) AS products FROM dim_products
      WHERE year IS NOT NULL GROUP BY 1) c
LEFT JOIN (SELECT p.year AS launch_year, sum(f.quantity) AS units, sum(f.revenue) AS revenue
           FROM fact_sales f JOIN dim_products p USING (product_key)
           WHERE p.year IS NOT NULL AND f.sale_date - p.launch_date BETWEEN 0 AND 89
           GROUP BY 1) e USING (launch_year)
""")

PRODUCT_FIRST_SALE_LAG_SQL = with_star("""
SELECT p.product_key, p.product_id, p.launch_date, f.first_sale_date,
       CAST(f.first_sale_date - p.launch_date AS INTEGER) AS lag_days
FROM dim_products p
JOIN (SELECT product_key, min(sale_date) AS first_sale_date FROM fact_sales
      WHERE sale_date IS NOT NULL AND product_key IS NOT NULL GROUP BY 1) f USING (product_key)
WHERE p.launch_date IS NOT NULL
""")

CATEGORY_NAME_HISTORY_SQL = with_star("""
SELECT category_id, category_name, min(_file_time) AS first_seen, max(_file_time) AS last_seen,
       count(DISTINCT _file_name) AS deliveries
FROM silver_category WHERE category_id IS NOT NULL GROUP BY 1, 2
""")

PRODUCT_PRICE_HISTORY_SQL = with_star("""
SELECT product_id, price, min(_file_time) AS first_seen, max(_file_time) AS last_seen,
       count(*) AS rows
FROM silver_products WHERE product_id IS NOT NULL AND price IS NOT NULL GROUP BY 1, 2
""")

LATE_ARRIVAL_PROFILE_SQL = f"""
SELECT strftime(d, '%Y-%m') AS sale_month, count(*) AS rows,
       count(*) FILTER (WHERE lag > 7) AS late_rows, CAST(max(lag) AS INTEGER) AS max_lag_days
FROM (SELECT {_day_first('sale_date')} AS d,
             CAST(_file_time AT TIME ZONE 'UTC' AS DATE) - {_day_first('sale_date')} AS lag
      FROM bronze_sales)
WHERE d IS NOT NULL GROUP BY 1
"""

REDELIVERED_SALES_CHANGES_SQL = """
SELECT sale_id, count(DISTINCT _file_name) AS files,
       count(DISTINCT (sale_date, store_id, product_id, quantity)) AS versions,
       min(_file_time) AS first_file_time, max(_file_time) AS last_file_time
FROM bronze_sales WHERE sale_id IS NOT NULL GROUP BY 1 HAVING count(DISTINCT _file_name) >= 2
"""

SALES_PARSE_REJECTS_SQL = f"""
SELECT sale_id, 'sale_date' AS field, sale_date AS raw_value, _file_name FROM bronze_sales
WHERE sale_date IS NOT NULL AND {_day_first('sale_date')} IS NULL
UNION ALL
SELECT sale_id, 'quantity', quantity, _file_name FROM bronze_sales
WHERE quantity IS NOT NULL AND ({_int_rule('quantity')}) IS NULL
"""

ORPHAN_SALES_REPORT_SQL = with_star("""
SELECT sale_id, product_id, store_id, unknown_product, unknown_store FROM (
  SELECT s.sale_id, s.product_id, s.store_id,
         NOT EXISTS (SELECT 1 FROM dim_products p WHERE p.product_id = s.product_id) AS unknown_product,
         NOT EXISTS (SELECT 1 FROM dim_stores d WHERE d.store_id = s.store_id) AS unknown_store
  FROM sale_latest s)
WHERE unknown_product OR unknown_store
""")

REFERENTIAL_INTEGRITY_SUMMARY_SQL = with_star("""
SELECT 'sales_to_products' AS relation, count(*) AS rows, count(*) - count(product_key) AS unmatched
FROM fact_sales
UNION ALL
SELECT 'sales_to_stores', count(*), count(*) FILTER (WHERE NOT EXISTS
  (SELECT 1 FROM dim_stores d WHERE d.store_id = f.store_id)) FROM fact_sales f
UNION ALL
SELECT 'products_to_categories', count(*), count(*) FILTER (WHERE NOT EXISTS
  (SELECT 1 FROM dim_category c WHERE c.category_id = p.category_id)) FROM dim_products p
UNION ALL
SELECT 'claims_to_sales', count(*), count(*) FILTER (WHERE NOT EXISTS
  (SELECT 1 FROM fact_sales f WHERE f.sale_id = w.sale_id)) FROM dim_warranty w
""")


def _union_datasets(template: str) -> str:
    datasets = ("category", "stores", "products", "sales", "warranty")
    return "\nUNION ALL\n".join(template.format(d=d) for d in datasets)


_KEYS = {
    "category": "category_id",
    "stores": "Store_ID",
    "products": "Product_ID",
    "sales": "sale_id",
    "warranty": "claim_id",
}

PROFILE_DUPLICATE_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{d}' AS dataset, {k} AS key_value, count(*) AS row_count FROM bronze_{d} "
    f"GROUP BY {k} HAVING count(*) > 1"
    for d, k in _KEYS.items()
)

EXACT_DUPLICATE_ROWS_SQL = _union_datasets(
    "SELECT '{d}' AS dataset, count(*) AS duplicate_groups, "
    "CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS surplus_rows "
    "FROM (SELECT *, count(*) AS n FROM bronze_{d} GROUP BY ALL HAVING count(*) > 1)"
)

_TRIMMED_CLAIM_DATE = "trim(claim_date, ' ')"

DATA_FRESHNESS_BY_DATASET_SQL = "\nUNION ALL\n".join(
    f"SELECT '{d}' AS dataset, count(DISTINCT _file_name) AS files, count(*) AS rows, "
    f"max(_file_time) AS last_file_time, {b} AS max_business_date FROM bronze_{d}"
    for d, b in [
        ("category", "CAST(NULL AS DATE)"),
        ("stores", "CAST(NULL AS DATE)"),
        ("products", "CAST(NULL AS DATE)"),
        ("sales", f"max({_day_first('sale_date')})"),
        ("warranty", f"max({_date_rule(_TRIMMED_CLAIM_DATE)})"),
    ]
)

_SILVER_KEYS = {
    "category": "category_id",
    "stores": "store_id",
    "products": "product_id",
    "sales": "sale_id",
    "warranty": "claim_id",
}

QUALITY_GATE_QUARANTINE_SQL = with_star(
    "\nUNION ALL\n".join(
        f"SELECT '{d}' AS dataset, count(*) AS rows_in, count({k}) AS rows_kept, "
        f"count(*) - count({k}) AS rows_dropped FROM silver_{d}"
        for d, k in _SILVER_KEYS.items()
    )
)

PEEK_ROWS_SQL = with_star("""
SELECT * FROM silver_sales WHERE sale_id IS NOT NULL
ORDER BY sale_id ASC NULLS LAST, _file_time ASC NULLS LAST, _file_name ASC NULLS LAST,
         CAST(sale_date AS VARCHAR) ASC NULLS LAST, store_id ASC NULLS LAST,
         product_id ASC NULLS LAST, CAST(quantity AS VARCHAR) ASC NULLS LAST
LIMIT 10
""")

PROFILE_NULL_COUNTS_SQL = _union_datasets(
    "SELECT 'bronze_{d}' AS table_name, column_name, CAST(null_count AS BIGINT) AS null_count "
    "FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM bronze_{d}) ON COLUMNS(*) "
    "INTO NAME column_name VALUE null_count)"
)

PRODUCT_ABC_CLASSES_SQL = with_star("""
SELECT product_key, product_id, revenue, revenue_rank,
       CASE WHEN total > 0 THEN (earlier + revenue) / total END AS cumulative_share,
       CASE WHEN total > 0 AND earlier * 100 < total * 80 THEN 'A'
            WHEN total > 0 AND earlier * 100 < total * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM (
  SELECT *, row_number() OVER (ORDER BY revenue DESC, product_key) AS revenue_rank,
         sum(revenue) OVER (ORDER BY revenue DESC, product_key) - revenue AS earlier, sum(revenue) OVER () AS total
  FROM (
    SELECT p.product_key, p.product_id, CAST(coalesce(sum(f.revenue), 0) AS BIGINT) AS revenue
    FROM dim_products p LEFT JOIN fact_sales f USING (product_key) GROUP BY 1, 2))
""")
