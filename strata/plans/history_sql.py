"""DuckDB SQL stating what the jobs on past values return, over the bronze tables."""

from strata.plans.star_sql import STAR_CTES, with_star

_TEXT_ORDER = """product_name DESC NULLS LAST, category_id DESC NULLS LAST,
          CAST(launch_date AS VARCHAR) DESC NULLS LAST, CAST(price AS VARCHAR) DESC NULLS LAST,
          CAST(year AS VARCHAR) DESC NULLS LAST, product_version DESC NULLS LAST"""

_HISTORY_CTES = f"""{STAR_CTES},
states AS (
  SELECT *, row(product_name, category_id, launch_date, price, year, product_version)::VARCHAR AS state
  FROM silver_products WHERE product_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY product_id, _file_time ORDER BY _file_name DESC, {_TEXT_ORDER}) = 1),
starts AS (
  SELECT * FROM states
  QUALIFY lag(state) OVER (PARTITION BY product_id ORDER BY _file_time) IS DISTINCT FROM state),
dim_products_history AS (
  SELECT p.product_key, s.product_id, s.product_name, s.category_id, s.launch_date, s.price, s.year,
         s.product_version, s._file_time AS valid_from,
         lead(s._file_time) OVER (PARTITION BY s.product_id ORDER BY s._file_time) AS valid_to,
         valid_to IS NULL AS is_current
  FROM starts s JOIN dim_products p USING (product_id))
"""

DIM_PRODUCTS_HISTORY_SQL = f"WITH {_HISTORY_CTES} SELECT * FROM dim_products_history"

FACT_SALES_AT_SALE_PRICE_SQL = f"""WITH {_HISTORY_CTES}
SELECT f.sale_id, f.product_key, f.sale_date, f.quantity, h.price AS price_at_sale,
       CAST(h.price AS BIGINT) * f.quantity AS revenue_at_sale, f.revenue AS revenue_current
FROM fact_sales f LEFT JOIN (
  SELECT f.sale_id, arg_max_null(h.price, h.valid_from) AS price
  FROM fact_sales f JOIN dim_products_history h
    ON h.product_key = f.product_key AND timezone('UTC', h.valid_from) < f.sale_date + INTERVAL 1 DAY
  GROUP BY 1) h USING (sale_id)
"""

PRICE_CHANGE_EFFECT_SQL = f"""WITH {_HISTORY_CTES},
changes AS (
  SELECT product_key, product_id, valid_from AS changed_at, price AS new_price,
         lag(price) OVER (PARTITION BY product_id ORDER BY valid_from) AS old_price,
         CAST(timezone('UTC', valid_from) AS DATE) AS day
  FROM dim_products_history WHERE price IS NOT NULL
  QUALIFY old_price <> new_price)
SELECT c.product_key, c.product_id, c.changed_at, c.old_price, c.new_price,
       CAST(coalesce(sum(f.quantity) FILTER (f.sale_date < c.day), 0) AS BIGINT) AS units_before,
       CAST(coalesce(sum(f.quantity) FILTER (f.sale_date >= c.day), 0) AS BIGINT) AS units_after,
       coalesce((SELECT min(sale_date) FROM fact_sales) <= c.day - 28
         AND (SELECT max(sale_date) FROM fact_sales) >= c.day + 27, false) AS complete
FROM changes c LEFT JOIN fact_sales f
  ON f.product_key = c.product_key AND f.sale_date BETWEEN c.day - 28 AND c.day + 27
GROUP BY c.product_key, c.product_id, c.changed_at, c.old_price, c.new_price, c.day
"""

# The fact as it stood at a month end: the best row of each sale, and the latest price of each
# product, among the rows that had arrived by then.
REVENUE_REVISION_HISTORY_SQL = with_star(f"""
SELECT s.as_of_month, strftime(s.sale_date, '%Y-%m') AS sale_month, count(*) AS sales,
       CAST(coalesce(sum(s.quantity), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(CAST(p.price AS BIGINT) * s.quantity), 0) AS BIGINT) AS revenue
FROM (
  SELECT m.as_of_month, s.* FROM silver_sales s
  JOIN (SELECT DISTINCT strftime(timezone('UTC', _file_time), '%Y-%m') AS as_of_month FROM silver_sales) m
    ON strftime(timezone('UTC', s._file_time), '%Y-%m') <= m.as_of_month
  WHERE s.sale_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY m.as_of_month, s.sale_id ORDER BY s.sale_date DESC NULLS LAST,
          s._file_time DESC, s._file_name DESC, s.store_id DESC NULLS LAST, s.product_id DESC NULLS LAST,
          CAST(s.quantity AS VARCHAR) DESC NULLS LAST) = 1) s
LEFT JOIN (
  SELECT m.as_of_month, p.* FROM silver_products p
  JOIN (SELECT DISTINCT strftime(timezone('UTC', _file_time), '%Y-%m') AS as_of_month FROM silver_sales) m
    ON strftime(timezone('UTC', p._file_time), '%Y-%m') <= m.as_of_month
  WHERE p.product_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY m.as_of_month, p.product_id ORDER BY p._file_time DESC,
          p._file_name DESC, {_TEXT_ORDER}) = 1) p
  ON p.as_of_month = s.as_of_month AND p.product_id = s.product_id
WHERE s.sale_date IS NOT NULL GROUP BY 1, 2
""")

# The last file to arrive is left out, as if it had never been delivered.
FACT_SALES_AFTER_WITHDRAWAL_SQL = """
WITH last_file AS (
  SELECT _file_name, _file_time FROM bronze_sales ORDER BY _file_time DESC, _file_name DESC LIMIT 1),
remaining AS (SELECT s.* FROM bronze_sales s ANTI JOIN last_file USING (_file_name, _file_time)),
""" + STAR_CTES.replace("FROM bronze_sales", "FROM remaining") + "SELECT * FROM fact_sales"
