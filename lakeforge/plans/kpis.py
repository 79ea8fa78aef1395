"""Gold KPIs over the sales fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def kpi_daily_revenue(fact: DataFrame) -> DataFrame:
    """Net revenue per order date; a NULL date is its own row."""
    return fact.groupBy("order_date").agg(F.sum("net_amount").alias("daily_revenue"))


def kpi_top_products(fact: DataFrame) -> DataFrame:
    """Net revenue of every product that sold, highest first (NULL last),
    ties by product id."""
    return (fact.groupBy("product_id").agg(F.sum("net_amount").alias("total_sales"))
            .orderBy(F.col("total_sales").desc_nulls_last(), F.col("product_id").asc()))


def per_order(fact: DataFrame) -> DataFrame:
    """One row per order: its attributes and line totals.

    Order attributes are equal on all lines of an order, so grouping by them
    with the order id costs nothing extra.  Later per-customer, per-store or
    per-staff measures aggregate these rows, which turns their distinct
    order counts into plain counts.
    """
    return (fact.groupBy("order_id", "store_id", "customer_id", "staff_id", "order_date", "status")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum("quantity").alias("units"),
                 F.sum("gross_amount").alias("gross_total"),
                 F.sum("net_amount").alias("net_total")))


def customer_value_metrics(fact: DataFrame) -> DataFrame:
    """Per buying customer (NULL is its own row): net revenue, orders, last
    order date, average order value and simple lifetime value."""
    metrics = (per_order(fact).groupBy("customer_id")
               .agg(F.sum("net_total").alias("total_revenue"),
                    F.count(F.lit(1)).alias("purchase_count"),
                    F.max("order_date").alias("last_purchase_date")))
    avg = F.col("total_revenue").cast("double") / F.col("purchase_count")
    return (metrics.withColumn("avg_order_value", avg)
            .withColumn("ltv", F.col("avg_order_value") * F.col("purchase_count")))


def customer_ltv(metrics: DataFrame, customers: DataFrame) -> DataFrame:
    """Value metrics followed by every silver customer column; buyers
    without a customer row (and the NULL customer) get NULL attributes."""
    return metrics.join(customers, "customer_id", "left")
