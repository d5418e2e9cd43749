"""DuckDB SQL stating what the accounts of deliveries and claims return."""

from strata.plans.star_sql import _date_rule, with_star


def _files(dataset: str, key: str, first: str = "") -> str:
    """One dataset's files. Rows of one key in one file never compete between files."""
    return f"""
SELECT '{dataset}' AS dataset, _file_name, _file_time, count(*) AS rows,
       count(*) FILTER (WHERE {key} IS NULL) AS null_key_rows,
       count(*) FILTER (WHERE {key} IS NOT NULL AND place = 1) AS current_rows,
       count(*) FILTER (WHERE {key} IS NOT NULL AND place > 1) AS replaced_rows
FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {first} _file_time DESC, _file_name DESC) AS place
      FROM silver_{dataset}) GROUP BY ALL"""


DELIVERY_LINEAGE_AUDIT_SQL = with_star("\nUNION ALL".join([
    _files("category", "category_id"), _files("stores", "store_id"), _files("products", "product_id"),
    _files("sales", "sale_id", "sale_date DESC NULLS LAST,"),
    _files("warranty", "claim_id", f"{_date_rule('claim_date')} DESC NULLS LAST,"),
]))

WARRANTY_CLAIMS_OUTSTANDING_SQL = with_star(f"""
, sold AS (
  SELECT date_trunc('month', sale_date) AS m, count(*) AS sales FROM fact_sales WHERE sale_date IS NOT NULL GROUP BY 1),
valued AS (SELECT max(m) AS v FROM sold),
aged AS (
  SELECT date_trunc('month', f.sale_date) AS m,
         greatest(0, datediff('month', f.sale_date, {_date_rule('w.claim_date')})) AS age
  FROM dim_warranty w JOIN fact_sales f USING (sale_id), valued
  WHERE f.sale_date IS NOT NULL AND date_trunc('month', {_date_rule('w.claim_date')}) <= v),
ages AS (SELECT unnest(range(0, 1200)) AS k),
triangle AS (
  SELECT m, k, (SELECT count(*) FROM aged a WHERE a.m = sold.m AND a.age <= k) AS c
  FROM sold, valued, ages WHERE k <= datediff('month', m, v)),
growth AS (
  SELECT a.k, CASE WHEN sum(a.c) = 0 THEN 1 ELSE sum(b.c) / sum(a.c) END AS f
  FROM triangle a JOIN triangle b ON a.m = b.m AND b.k = a.k + 1 GROUP BY 1)
SELECT sale_month, sales, claims_to_date, expected_claims, expected_claims - claims_to_date AS outstanding_claims
FROM (SELECT strftime(m, '%Y-%m') AS sale_month, sales, c AS claims_to_date,
             c * coalesce((SELECT product(f) FROM growth g WHERE g.k >= t.k), 1) AS expected_claims
      FROM triangle t JOIN sold USING (m), valued WHERE k = datediff('month', m, v))
""").replace(")\n\n, sold", "),\nsold")
