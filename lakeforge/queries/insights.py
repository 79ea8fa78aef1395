"""Reports across time over the raw tables, each with the SQL that states its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeforge.plans import insights, star
from lakeforge.queries import sqlparts as S
from lakeforge.queries._inputs import dim_products, fact_sales, raw, silver
from lakeforge.session import session_time_zone


def store_sell_through(spark: SparkSession, folder: str) -> DataFrame:
    return insights.store_sell_through(fact_sales(spark, folder), silver(spark, folder, "stocks"),
                                       dim_products(spark, folder))


def customer_churn(spark: SparkSession, folder: str) -> DataFrame:
    return insights.customer_churn(fact_sales(spark, folder))


def net_revenue_after_returns(spark: SparkSession, folder: str) -> DataFrame:
    return insights.net_revenue_after_returns(
        fact_sales(spark, folder), insights.clean_returns(raw(spark, folder, "returns")))


def stock_history(spark: SparkSession, folder: str) -> DataFrame:
    return insights.stock_history(raw(spark, folder, "stock_counts"))


def catalog_price_check(spark: SparkSession, folder: str) -> DataFrame:
    products = raw(spark, folder, "products")
    sales = star.fact_sales(silver(spark, folder, "order_items"), silver(spark, folder, "orders"),
                            products, line_columns=["list_price"], products_repeat=True)
    return insights.catalog_price_check(sales, products, session_time_zone(spark))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    return insights.products_bought_together(fact_sales(spark, folder))


def dim_customers_history(spark: SparkSession, folder: str) -> DataFrame:
    return insights.dim_customers_history(raw(spark, folder, "customers"))


_FACT = f"fact AS MATERIALIZED ({S.FACT_SALES_SQL})"
STORE_SELL_THROUGH_SQL = f"""
WITH {_FACT}, dim AS ({S.DIM_PRODUCTS_SQL}),
     moved AS (SELECT store_id, product_id, quantity AS sold, 0 AS on_hand FROM fact
               WHERE order_date BETWEEN DATE '2024-10-03' AND DATE '2024-12-31'
               UNION ALL
               SELECT store_id, product_id, 0, CASE WHEN quantity > 0 THEN quantity ELSE 0 END
               FROM ({S.SILVER_STOCKS_SQL}) s)
SELECT store_id, category_id, category_name, coalesce(sum(sold), 0)::BIGINT AS units_sold,
       sum(on_hand)::BIGINT AS units_on_hand,
       coalesce(sum(sold), 0)::DOUBLE / nullif(coalesce(sum(sold), 0) + sum(on_hand), 0) AS sell_through
FROM moved LEFT JOIN dim USING (product_id) GROUP BY ALL
"""
CUSTOMER_CHURN_SQL = f"""
WITH {_FACT},
     c AS (SELECT customer_id, date_trunc('month', min(order_date))::DATE AS cohort_month,
                  max(order_date) < DATE '2024-07-05' AS gone, sum(net_amount) AS revenue
           FROM fact WHERE customer_id IS NOT NULL AND order_date < DATE '2025-01-01' GROUP BY 1)
SELECT cohort_month, count(*) AS cohort_size, count(*) FILTER (WHERE gone) AS churned,
       coalesce(sum(revenue) FILTER (WHERE gone), 0) AS churned_revenue
FROM c GROUP BY 1
"""
_RETURNS = S.latest_sql(
    "SELECT * REPLACE (" + S.order_day_sql("return_date") + " AS return_date) FROM returns",
    ["return_id"], ["return_id", "order_id", "product_id", "quantity", "refund", "return_date",
                    "reason", "ingested_at"])
NET_REVENUE_AFTER_RETURNS_SQL = f"""
WITH {_FACT},
     moved AS (SELECT store_id, date_trunc('month', order_date)::DATE AS month,
                      net_amount AS sale, 0 AS refund FROM fact
               UNION ALL
               SELECT f.store_id, date_trunc('month', r.return_date)::DATE, 0, r.refund
               FROM ({_RETURNS}) r LEFT JOIN fact f
                 ON f.order_id = r.order_id AND f.product_id = r.product_id)
SELECT store_id, month, coalesce(sum(sale), 0) AS sales, coalesce(sum(refund), 0) AS refunds,
       coalesce(sum(sale), 0) - coalesce(sum(refund), 0) AS net_after_returns
FROM moved GROUP BY 1, 2
"""
_COUNTS = S.latest_sql("SELECT * FROM stock_counts WHERE counted_on IS NOT NULL",
                       ["store_id", "product_id", "counted_on"],
                       ["store_id", "product_id", "counted_on", "quantity", "ingested_at"])
STOCK_HISTORY_SQL = f"""
WITH ends AS (SELECT last_day(d::DATE) AS month_end
              FROM range(DATE '2021-01-01', DATE '2025-01-01', INTERVAL 1 MONTH) m(d)),
     held AS (SELECT month_end, store_id, product_id, quantity
              FROM ends JOIN ({_COUNTS}) c ON counted_on <= month_end
              QUALIFY row_number() OVER (PARTITION BY month_end, store_id, product_id
                                         ORDER BY counted_on DESC) = 1)
SELECT store_id, month_end, count(*) AS products, sum(quantity)::BIGINT AS units,
       count(*) FILTER (WHERE quantity = 0) AS out_of_stock
FROM held GROUP BY 1, 2
"""
CATALOG_PRICE_CHECK_SQL = f"""
WITH {_FACT},
     v AS ({S.latest_sql('SELECT * FROM products', ['product_id', 'ingested_at'],
                         S.PRODUCT_COLUMNS, version=None)}),
     priced AS (SELECT f.store_id, f.quantity, i.list_price AS line_price, v.list_price AS catalog_price
                FROM fact f
                JOIN ({S.SILVER_ITEMS_SQL}) i ON i.order_id = f.order_id AND i.product_id = f.product_id
                LEFT JOIN v ON v.product_id = f.product_id
                           AND (v.ingested_at AT TIME ZONE 'UTC')::DATE <= f.order_date
                WHERE f.order_date IS NOT NULL
                QUALIFY row_number() OVER (PARTITION BY f.order_id, f.product_id
                                           ORDER BY v.ingested_at DESC NULLS LAST) = 1)
SELECT store_id, count(*) AS lines,
       count(*) FILTER (WHERE line_price IS NULL OR catalog_price IS NULL) AS unpriced,
       count(*) FILTER (WHERE line_price < catalog_price) AS below,
       count(*) FILTER (WHERE line_price > catalog_price) AS above,
       coalesce(sum((line_price - catalog_price) * quantity), 0) AS difference
FROM priced GROUP BY 1
"""
PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH {_FACT}, b AS (SELECT DISTINCT order_id, product_id FROM fact),
     p AS (SELECT product_id, count(*) AS n FROM b GROUP BY 1),
     pairs AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders_both
               FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
               GROUP BY 1, 2 HAVING count(*) >= 10)
SELECT product_a, product_b, pa.n AS orders_a, pb.n AS orders_b, orders_both,
       orders_both::DOUBLE * (SELECT count(DISTINCT order_id) FROM fact) / (pa.n::DOUBLE * pb.n) AS lift
FROM pairs JOIN p pa ON pa.product_id = product_a JOIN p pb ON pb.product_id = product_b
"""
_ATTRIBUTES = "full_name, city, state, zip_code, phone, email_domain"
DIM_CUSTOMERS_HISTORY_SQL = f"""
WITH named AS (SELECT customer_id, email, phone, street, city, state, zip_code, ingested_at,
                      CASE WHEN strpos(email, '@') > 0 THEN split_part(email, '@', 2) END AS email_domain,
                      concat_ws(' ', first_name, last_name) AS full_name FROM customers),
     v AS ({S.latest_sql('SELECT * FROM named', ['customer_id', 'ingested_at'],
                         S.CLEAN_CUSTOMER_COLUMNS, version=None)}),
     w AS (SELECT *, row({_ATTRIBUTES}) AS held, lag(row({_ATTRIBUTES})) OVER c AS before,
                  row_number() OVER c AS n
           FROM v WINDOW c AS (PARTITION BY customer_id ORDER BY ingested_at))
SELECT customer_id, {_ATTRIBUTES}, ingested_at AS valid_from,
       lead(ingested_at) OVER (PARTITION BY customer_id ORDER BY ingested_at) AS valid_to
FROM w WHERE n = 1 OR held IS DISTINCT FROM before
"""
