"""Approximate aggregates over the sales fact.

Their results are estimates within stated bounds, so they have no exact
reference SQL; the tests compare them with exact counts instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeforge.plans import approx, reports
from lakeforge.queries._inputs import fact_sales


def approx_daily_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_daily_active_customers(fact_sales(spark, folder))


def approx_distinct_buyers_per_product(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_distinct_buyers_per_product(fact_sales(spark, folder))


def approx_order_value_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_order_value_percentiles(reports.order_totals(fact_sales(spark, folder)))


def approx_frequent_products(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_frequent_products(fact_sales(spark, folder))
