"""Analytical reports over the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeforge.plans import kpis, reports, star
from lakeforge.queries import sqlparts as S
from lakeforge.queries._inputs import dim_products, fact_sales, raw, silver


def order_totals(spark: SparkSession, folder: str) -> DataFrame:
    return reports.order_totals(fact_sales(spark, folder))


def store_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return reports.store_daily_revenue(fact_sales(spark, folder))


def brand_category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return reports.brand_category_revenue(fact_sales(spark, folder), dim_products(spark, folder))


def monthly_revenue_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_revenue_by_state(fact_sales(spark, folder),
                                            star.dim_stores(silver(spark, folder, "stores")))


def top_products_named(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_products_named(kpis.kpi_top_products(fact_sales(spark, folder)),
                                      dim_products(spark, folder))


def inventory_valuation(spark: SparkSession, folder: str) -> DataFrame:
    return reports.inventory_valuation(star.fact_inventory(silver(spark, folder, "stocks")),
                                       dim_products(spark, folder))


def stock_outs(spark: SparkSession, folder: str) -> DataFrame:
    return reports.stock_outs(star.fact_inventory(silver(spark, folder, "stocks")))


def late_shipments(spark: SparkSession, folder: str) -> DataFrame:
    return reports.late_shipments(silver(spark, folder, "orders"))


def staff_sales_performance(spark: SparkSession, folder: str) -> DataFrame:
    return reports.staff_sales_performance(fact_sales(spark, folder),
                                           star.dim_staffs(silver(spark, folder, "staffs")))


def order_status_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.order_status_summary(silver(spark, folder, "orders"), fact_sales(spark, folder))


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return reports.customer_cohort_retention(fact_sales(spark, folder))


def product_price_history(spark: SparkSession, folder: str) -> DataFrame:
    return reports.product_price_history(raw(spark, folder, "products"))


def email_domain_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.email_domain_counts(star.dim_customers(silver(spark, folder, "customers")))


def discount_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.discount_summary(fact_sales(spark, folder))


def orphan_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    return reports.orphan_order_lines(silver(spark, folder, "order_items"),
                                      silver(spark, folder, "orders"),
                                      raw(spark, folder, "products"))


def rfm_segments(spark: SparkSession, folder: str) -> DataFrame:
    return reports.rfm_segments(kpis.customer_value_metrics(fact_sales(spark, folder)))


def staff_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    return reports.staff_hierarchy(silver(spark, folder, "staffs"))


def staff_team_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return reports.staff_team_revenue(silver(spark, folder, "staffs"), fact_sales(spark, folder))


def stock_cover_days(spark: SparkSession, folder: str) -> DataFrame:
    """Days of stock on hand at the last 90 days' selling rate, per store and product."""
    return reports.stock_cover_days(star.fact_inventory(silver(spark, folder, "stocks")),
                                    fact_sales(spark, folder))


_FACT = f"({S.FACT_SALES_SQL}) f"
_DIM_PRODUCTS = f"({S.DIM_PRODUCTS_SQL})"
_STOCKS = f"({S.SILVER_STOCKS_SQL})"
_ORDERS = f"({S.SILVER_ORDERS_SQL})"

ORDER_TOTALS_SQL = f"""
SELECT order_id, store_id, customer_id, order_date, status, count(*) AS lines,
       sum(quantity)::BIGINT AS units, sum(gross_amount) AS gross_total,
       sum(net_amount) AS net_total
FROM {_FACT} GROUP BY order_id, store_id, customer_id, order_date, status
"""
STORE_DAILY_REVENUE_SQL = f"""
SELECT store_id, order_date, sum(net_amount) AS revenue, count(DISTINCT order_id) AS orders,
       sum(quantity)::BIGINT AS units
FROM {_FACT} GROUP BY store_id, order_date
"""
BRAND_CATEGORY_REVENUE_SQL = f"""
SELECT d.brand_id, d.brand_name, d.category_id, d.category_name, sum(f.net_amount) AS revenue,
       sum(f.quantity)::BIGINT AS units, count(*) AS lines
FROM {_FACT} JOIN {_DIM_PRODUCTS} d ON f.product_id = d.product_id
GROUP BY d.brand_id, d.brand_name, d.category_id, d.category_name
"""
MONTHLY_REVENUE_BY_STATE_SQL = f"""
SELECT s.state, date_trunc('month', f.order_date)::DATE AS month, sum(f.net_amount) AS revenue,
       count(DISTINCT f.customer_id) AS customers
FROM {_FACT} LEFT JOIN ({S.SILVER_STORES_SQL}) s ON f.store_id = s.store_id
GROUP BY 1, 2
"""
TOP_PRODUCTS_NAMED_SQL = f"""
SELECT (row_number() OVER (ORDER BY t.total_sales DESC, t.product_id))::INT AS rank,
       t.product_id, d.product_name, d.brand_name, d.category_name, t.total_sales
FROM (SELECT product_id, sum(net_amount) AS total_sales FROM {_FACT} GROUP BY product_id) t
LEFT JOIN {_DIM_PRODUCTS} d ON t.product_id = d.product_id
WHERE t.total_sales IS NOT NULL
QUALIFY rank <= 10
"""
INVENTORY_VALUATION_SQL = f"""
SELECT i.store_id, count(*) AS products, sum(i.quantity)::BIGINT AS units,
       sum(i.quantity * d.list_price) AS stock_value
FROM {_STOCKS} i JOIN {_DIM_PRODUCTS} d ON i.product_id = d.product_id
GROUP BY i.store_id
"""
STOCK_OUTS_SQL = f"""
SELECT store_id, count(*) AS pairs, count(*) FILTER (WHERE quantity = 0) AS out_of_stock,
       count(*) FILTER (WHERE quantity IS NULL OR quantity < 0) AS invalid,
       (count(*) FILTER (WHERE quantity = 0))::DOUBLE / count(*) AS out_of_stock_share
FROM {_STOCKS} GROUP BY store_id
"""
LATE_SHIPMENTS_SQL = f"""
WITH o AS (
  SELECT store_id, {S.iso_day_sql('required_date')} AS r, {S.iso_day_sql('shipped_date')} AS s
  FROM {_ORDERS} WHERE upper(trim(order_status)) = 'COMPLETED')
SELECT store_id, count(*) AS shipped, count(*) FILTER (WHERE s > r) AS late,
       avg(CASE WHEN s > r THEN datediff('day', r, s) END)::DOUBLE AS avg_days_late
FROM o WHERE r IS NOT NULL AND s IS NOT NULL GROUP BY store_id
"""
STAFF_SALES_PERFORMANCE_SQL = f"""
SELECT f.staff_id, d.full_name, d.store_id AS home_store_id, sum(f.net_amount) AS revenue,
       count(DISTINCT f.order_id) AS orders,
       count(DISTINCT f.order_id) FILTER (WHERE f.store_id <> d.store_id) AS other_store_orders
FROM {_FACT} LEFT JOIN ({S.SILVER_STAFFS_SQL}) d ON f.staff_id = d.staff_id
GROUP BY f.staff_id, d.full_name, d.store_id
"""
ORDER_STATUS_SUMMARY_SQL = f"""
WITH c AS (SELECT upper(trim(order_status)) AS status, count(*) AS orders
           FROM {_ORDERS} GROUP BY 1),
     r AS (SELECT upper(trim(status)) AS status, sum(net_amount) AS revenue FROM {_FACT} GROUP BY 1)
SELECT c.status, c.orders, r.revenue FROM c LEFT JOIN r ON c.status IS NOT DISTINCT FROM r.status
"""
CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH a AS (SELECT DISTINCT customer_id, date_trunc('month', order_date)::DATE AS m FROM {_FACT}
           WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
     c AS (SELECT customer_id, min(m) AS cohort FROM a GROUP BY customer_id),
     s AS (SELECT cohort, count(*) AS size FROM c GROUP BY cohort)
SELECT c.cohort AS cohort_month,
       ((year(a.m) - year(c.cohort)) * 12 + month(a.m) - month(c.cohort))::INT AS months_since,
       count(DISTINCT a.customer_id) AS active_customers, any_value(s.size) AS cohort_size
FROM a JOIN c ON a.customer_id = c.customer_id JOIN s ON s.cohort = c.cohort
GROUP BY 1, 2
"""
PRODUCT_PRICE_HISTORY_SQL = f"""
WITH v AS ({S.latest_sql('SELECT * FROM products', ['product_id', 'ingested_at'],
                         S.PRODUCT_COLUMNS, version=None)}),
     w AS (SELECT product_id, ingested_at, list_price,
                  lag(list_price) OVER (PARTITION BY product_id ORDER BY ingested_at) AS old_price,
                  row_number() OVER (PARTITION BY product_id ORDER BY ingested_at) AS n FROM v)
SELECT product_id, ingested_at AS changed_at, old_price, list_price AS new_price
FROM w WHERE n > 1 AND list_price IS DISTINCT FROM old_price
"""
EMAIL_DOMAIN_COUNTS_SQL = f"""
SELECT lower(trim(email_domain)) AS domain, count(*) AS customers
FROM ({S.SILVER_CUSTOMERS_SQL}) c GROUP BY 1
"""
DISCOUNT_SUMMARY_SQL = f"""
SELECT discount, count(*) AS lines, sum(gross_amount) AS gross, sum(net_amount) AS net,
       sum(CASE WHEN gross_amount IS NOT NULL AND net_amount IS NOT NULL
                THEN gross_amount - net_amount END) AS discount_given
FROM {_FACT} GROUP BY discount
"""
ORPHAN_ORDER_LINES_SQL = f"""
SELECT i.order_id, i.product_id, i.quantity, i.list_price, i.discount,
       CASE WHEN o.order_id IS NULL AND p.product_id IS NULL THEN 'unknown_both'
            WHEN o.order_id IS NULL THEN 'unknown_order' ELSE 'unknown_product' END AS reason
FROM ({S.SILVER_ITEMS_SQL}) i
LEFT JOIN {_ORDERS} o ON i.order_id = o.order_id
LEFT JOIN ({S.SILVER_PRODUCTS_SQL}) p ON i.product_id = p.product_id
WHERE o.order_id IS NULL OR p.product_id IS NULL
"""
_METRICS = f"""(SELECT customer_id, sum(net_amount) AS total_revenue,
  count(DISTINCT order_id) AS purchase_count, max(order_date) AS last_purchase_date
  FROM {_FACT} GROUP BY customer_id)"""
RFM_SEGMENTS_SQL = f"""
WITH b AS (SELECT customer_id, datediff('day', last_purchase_date, DATE '2025-01-01')::INT
                  AS recency_days, purchase_count, total_revenue FROM {_METRICS} m
           WHERE customer_id IS NOT NULL AND last_purchase_date IS NOT NULL
             AND total_revenue IS NOT NULL),
     n AS (SELECT count(*) AS n FROM b),
     r AS (SELECT b.*, rank() OVER (ORDER BY recency_days DESC) AS rr,
                  rank() OVER (ORDER BY purchase_count) AS fr,
                  rank() OVER (ORDER BY total_revenue) AS mr FROM b),
     s AS (SELECT r.customer_id, r.recency_days, r.purchase_count, r.total_revenue,
                  (1 + floor(5 * (rr - 1) / n.n))::INT AS r_score,
                  (1 + floor(5 * (fr - 1) / n.n))::INT AS f_score,
                  (1 + floor(5 * (mr - 1) / n.n))::INT AS m_score FROM r, n)
SELECT *, r_score::VARCHAR || f_score::VARCHAR || m_score::VARCHAR AS segment FROM s
"""
_WALKS = f"""
WITH RECURSIVE st AS (SELECT staff_id, manager_id FROM ({S.SILVER_STAFFS_SQL}) x),
walk AS (
  SELECT staff_id AS member, staff_id AS reached, manager_id AS nxt, [staff_id] AS path, 0 AS depth,
         false AS broken, false AS in_cycle, manager_id IS NOT NULL AS moving FROM st
  UNION ALL
  SELECT w.member,
         CASE WHEN p.staff_id IS NOT NULL AND NOT list_contains(w.path, w.nxt) THEN w.nxt
              ELSE w.reached END,
         CASE WHEN p.staff_id IS NOT NULL AND NOT list_contains(w.path, w.nxt) THEN p.manager_id
              ELSE w.nxt END,
         CASE WHEN p.staff_id IS NOT NULL AND NOT list_contains(w.path, w.nxt)
              THEN list_append(w.path, w.nxt) ELSE w.path END,
         w.depth + CASE WHEN p.staff_id IS NOT NULL AND NOT list_contains(w.path, w.nxt)
                        THEN 1 ELSE 0 END,
         w.broken OR p.staff_id IS NULL,
         w.in_cycle OR (p.staff_id IS NOT NULL AND list_contains(w.path, w.nxt)),
         p.staff_id IS NOT NULL AND NOT list_contains(w.path, w.nxt) AND p.manager_id IS NOT NULL
  FROM walk w LEFT JOIN st p ON p.staff_id = w.nxt WHERE w.moving),
done AS (SELECT * FROM walk WHERE NOT moving)
"""
STAFF_HIERARCHY_SQL = _WALKS + """
SELECT member AS staff_id, depth, reached AS top_id, broken, in_cycle FROM done
"""
STAFF_TEAM_REVENUE_SQL = _WALKS + f""",
pairs AS (SELECT member, unnest(path) AS boss FROM done),
rev AS (SELECT staff_id, sum(net_amount) AS revenue FROM {_FACT} GROUP BY staff_id),
team AS (SELECT p.boss, count(*) AS team_size, sum(r.revenue) AS team_revenue
         FROM pairs p LEFT JOIN rev r ON r.staff_id = p.member GROUP BY p.boss),
direct AS (SELECT manager_id AS boss, count(*) AS n FROM st WHERE manager_id IS NOT NULL
           GROUP BY manager_id)
SELECT s.staff_id, coalesce(d.n, 0) AS direct_reports, t.team_size, t.team_revenue
FROM st s LEFT JOIN team t ON t.boss = s.staff_id LEFT JOIN direct d ON d.boss = s.staff_id
"""
STOCK_COVER_DAYS_SQL = f"""
WITH latest AS (SELECT max(order_date) AS d FROM {_FACT}),
     sold AS (SELECT f.store_id, f.product_id, sum(f.quantity) AS units_sold
              FROM {_FACT}, latest WHERE f.order_date > latest.d - INTERVAL 90 DAY
              GROUP BY f.store_id, f.product_id)
SELECT i.store_id, i.product_id, i.quantity AS on_hand,
       coalesce(s.units_sold, 0)::BIGINT AS units_sold,
       CASE WHEN i.quantity >= 0 AND s.units_sold > 0
            THEN i.quantity / (s.units_sold / 90.0) END AS cover_days
FROM {_STOCKS} i LEFT JOIN sold s ON i.store_id = s.store_id AND i.product_id = s.product_id
"""
