"""Approximate aggregates: bounded memory per group, a fraction of the
exact cost, with stated error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# log2 of the HLL sketch's bucket count: 2^14 buckets give a relative
# standard error of about 0.8%, and the sketch stays exact-sized (a list of
# coupons) for small groups, so counts of a few dozen come out exact.
HLL_LG_K = 14


def approx_distinct(col: str) -> F.Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), HLL_LG_K))


def approx_daily_active_customers(fact: DataFrame) -> DataFrame:
    return (fact.groupBy("order_date")
            .agg(F.count(F.lit(1)).alias("lines"),
                 approx_distinct("customer_id").alias("approx_customers")))


def approx_distinct_buyers_per_product(fact: DataFrame) -> DataFrame:
    return (fact.groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("lines"),
                 approx_distinct("customer_id").alias("approx_buyers")))


# Quantile summary size: rank error at most n / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000


def approx_order_value_percentiles(order_totals: DataFrame) -> DataFrame:
    q = F.percentile_approx("net_total", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    return (order_totals.where(F.col("net_total").isNotNull())
            .groupBy("store_id")
            .agg(F.count(F.lit(1)).alias("orders"), q.alias("q"))
            .select("store_id", "orders", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


def frequent_items(df: DataFrame, column: str, support: float, epsilon: float) -> DataFrame:
    """Items holding at least ``support`` of all rows, with estimated counts.

    Every item with count >= support * N is reported, none below
    (support - epsilon) * N, and each estimate is within epsilon * N.  One
    aggregate reads the rows once; its sketch tracks a fixed number of items.
    """
    tracked = int(8 / epsilon)
    most = int(2 / support)
    found = df.agg(F.count(F.lit(1)).alias("n"),
                   F.expr(f"approx_top_k(`{column}`, {most}, {tracked})").alias("top"))
    return (found.select("n", F.explode("top").alias("t")).where(F.col("t.item").isNotNull())
            .where(F.col("t.count") >= F.lit(support - epsilon / 2) * F.col("n"))
            .select(F.col("t.item").alias(column), F.col("t.count").alias("est_lines")))


def approx_frequent_products(fact: DataFrame, support: float = 0.01,
                             epsilon: float = 0.001) -> DataFrame:
    return frequent_items(fact.select("product_id"), "product_id", support, epsilon)
