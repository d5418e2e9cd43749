"""DuckDB SQL stating what the silver tables, dimensions and fact hold.

Each constant states what a job returns as plain set-based SQL over the bronze tables
registered as views named ``bronze_<dataset>``. Tests run them in DuckDB and compare the
results with the Spark jobs. ``STAR_CTES`` is the shared chain; the other constants select
from it.
"""

# Lenient integer: optional sign and digits with optional fraction, or a fraction alone,
# between optional spaces; truncated toward zero; null beyond 32 bits.
def _int_rule(x: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({x}, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+) *') THEN "
        f"TRY_CAST(CASE WHEN regexp_extract({x}, '^ *[+-]?0*([0-9]*)', 1) = '' THEN '0' "
        f"ELSE regexp_extract({x}, '^ *([+-]?)', 1) || regexp_extract({x}, '^ *[+-]?0*([0-9]*)', 1) "
        f"END AS INTEGER) END"
    )


# Lenient date: yyyy, yyyy-M or yyyy-M-d after trimming white space, optional time after it.
def _date_rule(x: str) -> str:
    t = f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"
    p = "'^([0-9]{4})(-([0-9]{1,2})(-([0-9]{1,2}))?)?([ T].*)?$'"
    return (
        f"CASE WHEN regexp_matches({t}, {p}) THEN try_strptime("
        f"regexp_extract({t}, {p}, 1) || '-' || "
        f"lpad(coalesce(nullif(regexp_extract({t}, {p}, 3), ''), '1'), 2, '0') || '-' || "
        f"lpad(coalesce(nullif(regexp_extract({t}, {p}, 5), ''), '1'), 2, '0'), '%Y-%m-%d')::DATE END"
    )


def _day_first(x: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({x}, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}') "
        f"THEN try_strptime({x}, '%d-%m-%Y')::DATE END"
    )


def _trim(x: str) -> str:
    return f"trim({x}, ' ')"


SILVER_CATEGORY_SQL = f"""
SELECT category_id, {_trim('category_name')} AS category_name, _file_name, _file_time
FROM bronze_category
"""

SILVER_PRODUCTS_SQL = f"""
SELECT Product_ID AS product_id,
       regexp_replace(Product_Name, '\\s*\\(.*?\\)', '', 'g') AS product_name,
       Category_ID AS category_id,
       {_date_rule('Launch_Date')} AS launch_date,
       {_int_rule('Price')} AS price,
       CAST(year({_date_rule('Launch_Date')}) AS INTEGER) AS year,
       coalesce(nullif(regexp_extract(Product_Name, '\\((.*?)\\)', 1), ''), 'single version')
           AS product_version,
       _file_name, _file_time
FROM bronze_products
"""

SILVER_SALES_SQL = f"""
SELECT sale_id, {_day_first('sale_date')} AS sale_date, store_id, product_id,
       {_int_rule('quantity')} AS quantity, _file_name, _file_time
FROM bronze_sales
"""

SILVER_STORES_SQL = f"""
SELECT {_trim('Store_ID')} AS store_id, {_trim('Store_Name')} AS store_name,
       {_trim('City')} AS city, {_trim('Country')} AS country, _file_name, _file_time
FROM bronze_stores
"""

SILVER_WARRANTY_SQL = f"""
SELECT {_trim('claim_id')} AS claim_id, {_trim('claim_date')} AS claim_date,
       {_trim('sale_id')} AS sale_id, {_trim('repair_status')} AS repair_status,
       CAST(year({_date_rule(_trim('claim_date'))}) AS INTEGER) AS claim_year,
       _file_name, _file_time
FROM bronze_warranty
"""

# Shared chain: silver tables, dimensions and the fact, for a first load at 2025-01-01 UTC.
STAR_CTES = f"""
silver_category AS ({SILVER_CATEGORY_SQL}),
silver_products AS ({SILVER_PRODUCTS_SQL}),
silver_sales AS ({SILVER_SALES_SQL}),
silver_stores AS ({SILVER_STORES_SQL}),
silver_warranty AS ({SILVER_WARRANTY_SQL}),
dim_category AS (
  SELECT category_id, category_name FROM silver_category WHERE category_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY category_id ORDER BY _file_time DESC, _file_name DESC,
          category_name DESC NULLS LAST) = 1),
dim_stores AS (
  SELECT store_id, store_name, city, country FROM silver_stores WHERE store_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY _file_time DESC, _file_name DESC,
          store_name DESC NULLS LAST, city DESC NULLS LAST, country DESC NULLS LAST) = 1),
dim_warranty AS (
  SELECT claim_id, claim_date, sale_id, repair_status, claim_year FROM silver_warranty
  WHERE claim_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY {_date_rule('claim_date')} DESC NULLS LAST,
          _file_time DESC, _file_name DESC, claim_date DESC NULLS LAST, sale_id DESC NULLS LAST,
          repair_status DESC NULLS LAST, CAST(claim_year AS VARCHAR) DESC NULLS LAST) = 1),
product_latest AS (
  SELECT product_id, product_name, category_id, launch_date, price, year, product_version
  FROM silver_products WHERE product_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY _file_time DESC, _file_name DESC,
          product_name DESC NULLS LAST, category_id DESC NULLS LAST,
          CAST(launch_date AS VARCHAR) DESC NULLS LAST, CAST(price AS VARCHAR) DESC NULLS LAST,
          CAST(year AS VARCHAR) DESC NULLS LAST, product_version DESC NULLS LAST) = 1),
dim_products AS (
  SELECT CAST(row_number() OVER (ORDER BY product_id) AS BIGINT) AS product_key, product_id,
         product_name, category_id, launch_date, price, year, product_version,
         TIMESTAMPTZ '2025-01-01 00:00:00+00' AS created_at,
         TIMESTAMPTZ '2025-01-01 00:00:00+00' AS updated_at
  FROM product_latest),
sale_latest AS (
  SELECT * FROM silver_sales WHERE sale_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY sale_date DESC NULLS LAST,
          _file_time DESC, _file_name DESC, CAST(sale_date AS VARCHAR) DESC NULLS LAST,
          store_id DESC NULLS LAST, product_id DESC NULLS LAST,
          CAST(quantity AS VARCHAR) DESC NULLS LAST) = 1),
claim_latest AS (
  SELECT sale_id, claim_id FROM dim_warranty WHERE sale_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY {_date_rule('claim_date')} DESC NULLS LAST,
          claim_id DESC) = 1),
fact_sales AS (
  SELECT s.sale_id, p.product_key, s.store_id, p.category_id, c.claim_id, s.sale_date,
         p.price, s.quantity, CAST(p.price AS BIGINT) * CAST(s.quantity AS BIGINT) AS revenue
  FROM sale_latest s
  LEFT JOIN dim_products p ON s.product_id = p.product_id
  LEFT JOIN claim_latest c ON s.sale_id = c.sale_id)
"""


def with_star(select_sql: str) -> str:
    """A full statement: the shared chain followed by ``select_sql``."""
    return f"WITH {STAR_CTES}\n{select_sql}"


DIM_CATEGORY_SQL = with_star("SELECT * FROM dim_category")
DIM_STORES_SQL = with_star("SELECT * FROM dim_stores")
DIM_WARRANTY_SQL = with_star("SELECT * FROM dim_warranty")
DIM_PRODUCTS_FIRST_LOAD_SQL = with_star("SELECT * FROM dim_products")
FACT_SALES_SQL = with_star("SELECT * FROM fact_sales")


# Two product loads: ids delivered before 2022 get keys first (at 2022-01-01), the rest after.
DIM_PRODUCTS_SECOND_LOAD_SQL = with_star("""
SELECT CAST(CASE WHEN early THEN rn
                 ELSE (SELECT count(DISTINCT product_id) FROM silver_products
                       WHERE product_id IS NOT NULL
                         AND _file_time < TIMESTAMPTZ '2022-01-01 00:00:00+00') + rn END AS BIGINT)
         AS product_key,
       product_id, product_name, category_id, launch_date, price, year, product_version,
       CASE WHEN early THEN TIMESTAMPTZ '2022-01-01 00:00:00+00'
            ELSE TIMESTAMPTZ '2025-01-01 00:00:00+00' END AS created_at,
       TIMESTAMPTZ '2025-01-01 00:00:00+00' AS updated_at
FROM (
  SELECT p.*, e.product_id IS NOT NULL AS early,
         row_number() OVER (PARTITION BY e.product_id IS NOT NULL ORDER BY p.product_id) AS rn
  FROM product_latest p
  LEFT JOIN (SELECT DISTINCT product_id FROM silver_products WHERE product_id IS NOT NULL
             AND _file_time < TIMESTAMPTZ '2022-01-01 00:00:00+00') e USING (product_id))
""")

# One load per delivery month: keys in order of first delivery month, then product id.
DIM_PRODUCTS_MONTHLY_REPLAY_SQL = with_star("""
SELECT CAST(row_number() OVER (ORDER BY f.first_month, p.product_id) AS BIGINT) AS product_key,
       p.product_id, p.product_name, p.category_id, p.launch_date, p.price, p.year,
       p.product_version,
       timezone('UTC', f.first_month + INTERVAL 1 MONTH) AS created_at,
       (SELECT timezone('UTC', max(date_trunc('month', timezone('UTC', _file_time))) + INTERVAL 1 MONTH)
        FROM silver_products) AS updated_at
FROM product_latest p
JOIN (SELECT product_id, min(date_trunc('month', timezone('UTC', _file_time))) AS first_month
      FROM silver_products WHERE product_id IS NOT NULL GROUP BY 1) f USING (product_id)
""")

CLUSTER_PRODUCTS_BY_KEY_SQL = DIM_PRODUCTS_FIRST_LOAD_SQL

REGISTER_CATALOG_TABLES_SQL = with_star("""
SELECT 'silver.category' AS table_name, count(*) AS row_count FROM silver_category
UNION ALL SELECT 'silver.products', count(*) FROM silver_products
UNION ALL SELECT 'silver.sales', count(*) FROM silver_sales
UNION ALL SELECT 'silver.stores', count(*) FROM silver_stores
UNION ALL SELECT 'silver.warranty', count(*) FROM silver_warranty
""")

SILVER_SALES_INCREMENTAL_SQL = SILVER_SALES_SQL

STORE_DAILY_REVENUE_INCREMENTAL_SQL = with_star("""
SELECT store_id, sale_date, count(*) AS sales, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
       CAST(sum(revenue) AS BIGINT) AS revenue
FROM fact_sales GROUP BY 1, 2
""")
