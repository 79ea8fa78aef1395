"""Cleaning steps and entity cleaners over the raw tables."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from lakeforge.operators.columns import lowercase_columns as _lowercase
from lakeforge.operators.dedup import dedup_available_keys as _dedup_available
from lakeforge.operators.dedup import distinct_rows, latest_by_key
from lakeforge.operators.enrich import (add_email_domain, fill_defaults as _fill,
                                        normalize_order_date as _normalize, replace_with_full_name,
                                        stamp)
from lakeforge.queries import sqlparts as S
from lakeforge.queries._inputs import raw, silver

# Fixed processing instant of the audit-stamp example.
AUDIT_AS_OF = datetime(2025, 2, 1, tzinfo=timezone.utc)


def lowercase_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Staff rows with every (mixed-case) column name lower-cased."""
    return _lowercase(raw(spark, folder, "staffs"))


def dedup_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Latest version of each customer by ingestion time, with the fixed tie rule."""
    return latest_by_key(raw(spark, folder, "customers"), ["customer_id"], "ingested_at")


def dedup_full_row(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines with exact repeats (all columns) removed."""
    return distinct_rows(raw(spark, folder, "order_items"))


def dedup_available_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Stock snapshots deduplicated on the candidate keys they have."""
    return _dedup_available(raw(spark, folder, "stocks"), ["store_id", "product_id", "stock_id"])


def email_domain(spark: SparkSession, folder: str) -> DataFrame:
    return add_email_domain(raw(spark, folder, "customers"))


def full_name(spark: SparkSession, folder: str) -> DataFrame:
    return replace_with_full_name(raw(spark, folder, "customers"))


def fill_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Products with a missing list price set to zero."""
    return _fill(raw(spark, folder, "products"), {"list_price": 0})


def normalize_date(spark: SparkSession, folder: str) -> DataFrame:
    return _normalize(raw(spark, folder, "store_orders"))


def audit_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Brands stamped with one processing instant (a fixed one here)."""
    return stamp(raw(spark, folder, "brands"), "process_timestamp", AUDIT_AS_OF)


def clean_brands(spark: SparkSession, folder: str) -> DataFrame:
    return silver(spark, folder, "brands")


def clean_categories(spark: SparkSession, folder: str) -> DataFrame:
    return silver(spark, folder, "categories")


def clean_customers(spark: SparkSession, folder: str) -> DataFrame:
    return silver(spark, folder, "customers")


def clean_products(spark: SparkSession, folder: str) -> DataFrame:
    return silver(spark, folder, "products")


def clean_orders(spark: SparkSession, folder: str) -> DataFrame:
    return silver(spark, folder, "orders")


def clean_order_items(spark: SparkSession, folder: str) -> DataFrame:
    return silver(spark, folder, "order_items")


def clean_staffs(spark: SparkSession, folder: str) -> DataFrame:
    return silver(spark, folder, "staffs")


def clean_stocks(spark: SparkSession, folder: str) -> DataFrame:
    return silver(spark, folder, "stocks")


def clean_stores(spark: SparkSession, folder: str) -> DataFrame:
    return silver(spark, folder, "stores")


LOWERCASE_COLUMNS_SQL = (
    'SELECT staff_id, "First_Name" AS first_name, "Last_Name" AS last_name, "Email" AS email, '
    '"Phone" AS phone, active, store_id, manager_id, ingested_at FROM staffs')
DEDUP_BY_KEY_SQL = S.latest_sql("SELECT * FROM customers", ["customer_id"], S.CUSTOMER_COLUMNS)
DEDUP_FULL_ROW_SQL = "SELECT DISTINCT * FROM order_items"
DEDUP_AVAILABLE_KEYS_SQL = S.latest_sql("SELECT * FROM stocks", ["store_id", "product_id"],
                                        ["store_id", "product_id", "quantity", "ingested_at"])
EMAIL_DOMAIN_SQL = ("SELECT *, CASE WHEN strpos(email, '@') > 0 THEN split_part(email, '@', 2) "
                    "END AS email_domain FROM customers")
FULL_NAME_SQL = ("SELECT customer_id, email, phone, street, city, state, zip_code, ingested_at, "
                 "concat_ws(' ', first_name, last_name) AS full_name FROM customers")
FILL_DEFAULTS_SQL = ("SELECT product_id, product_name, brand_id, category_id, model_year, "
                     "coalesce(list_price, 0.00::DECIMAL(12,2)) AS list_price, ingested_at "
                     "FROM products")
NORMALIZE_DATE_SQL = ("SELECT order_id, customer_id, order_status, " +
                      S.order_day_sql("order_date") + " AS order_date, required_date, "
                      "shipped_date, store_id, staff_id, ingested_at FROM store_orders")
AUDIT_TIMESTAMP_SQL = ("SELECT brand_id, brand_name, ingested_at, "
                       "TIMESTAMPTZ '2025-02-01 00:00:00+00' AS process_timestamp FROM brands")
