"""Data-quality reports over the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeforge.entities import ENTITIES
from lakeforge.plans import quality
from lakeforge.queries import sqlparts as S
from lakeforge.queries._inputs import raw, silver
from lakeforge.session import scratch_root
from lakeforge.sources.tables import LayerStore

RAW_TABLES = list(ENTITIES)
SILVER_TABLES = [spec.silver_name for spec in ENTITIES.values()]


def duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    tables = {name: raw(spark, folder, name) for name in RAW_TABLES}
    keys = {name: [k for k in ENTITIES[name].key_candidates if k in tables[name].columns]
            for name in RAW_TABLES}
    return quality.duplicate_report(tables, keys)


def referential_integrity_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.referential_integrity_report(
        {name: silver(spark, folder, name) for name in SILVER_TABLES})


def validate_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Rule failure counts; the failing rows are written to a quarantine table."""
    tables = {name: raw(spark, folder, name)
              for name in ("products", "customers", "store_orders", "order_items", "stocks")}
    result = quality.validate(tables, spark=spark)
    store = LayerStore.fresh(spark, scratch_root(spark), "quarantine")
    stored = store.overwrite(result.quarantine, "rule_failures", allow_schema_change=True)
    return quality.quarantine_counts(stored)


def _dup_sql(table: str, keys: list[str]) -> str:
    key_list = ", ".join(keys)
    return f"""
SELECT '{table}' AS table_name,
       (SELECT count(*) FROM {table}) AS raw_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS distinct_rows,
       (SELECT count(*) FROM (SELECT DISTINCT {key_list} FROM {table})) AS distinct_keys,
       (SELECT count(*) FROM (SELECT {key_list} FROM (SELECT DISTINCT * EXCLUDE (ingested_at)
                                                       FROM {table})
                              GROUP BY {key_list} HAVING count(*) >= 2)) AS versioned_keys"""


DUPLICATE_REPORT_SQL = " UNION ALL ".join(
    _dup_sql(n, [k for k in ENTITIES[n].key_candidates if k != "order_item_id" and k != "stock_id"])
    for n in RAW_TABLES)

_SILVER_SQL = {
    "products": S.SILVER_PRODUCTS_SQL, "brands": S.SILVER_BRANDS_SQL,
    "categories": S.SILVER_CATEGORIES_SQL, "staffs": S.SILVER_STAFFS_SQL,
    "stores": S.SILVER_STORES_SQL, "orders": S.SILVER_ORDERS_SQL,
    "customers": S.SILVER_CUSTOMERS_SQL, "order_items": S.SILVER_ITEMS_SQL,
    "stocks": S.SILVER_STOCKS_SQL,
}


def _ref_sql(ref: quality.Reference) -> str:
    return f"""
SELECT '{ref.relation}' AS relation, count(*) AS child_rows,
       count(*) FILTER (WHERE c.{ref.column} IS NULL) AS null_refs,
       count(*) FILTER (WHERE c.{ref.column} IS NOT NULL AND p.k IS NULL) AS dangling_refs
FROM ({_SILVER_SQL[ref.child]}) c
LEFT JOIN (SELECT DISTINCT {ref.key} AS k FROM ({_SILVER_SQL[ref.parent]}) x) p
  ON c.{ref.column} = p.k"""


REFERENTIAL_INTEGRITY_REPORT_SQL = " UNION ALL ".join(_ref_sql(r) for r in quality.SILVER_REFERENCES)

VALIDATE_QUARANTINE_SQL = f"""
SELECT 'products' AS table_name, 'missing_price' AS rule,
       (SELECT count(*) FROM products WHERE list_price IS NULL) AS failed_rows
UNION ALL SELECT 'customers', 'bad_email',
       (SELECT count(*) FROM customers WHERE email IS NOT NULL
          AND NOT regexp_full_match(email, '[^@]+@[^@]+'))
UNION ALL SELECT 'store_orders', 'bad_date',
       (SELECT count(*) FROM store_orders WHERE {S.order_day_sql('order_date')} IS NULL)
UNION ALL SELECT 'order_items', 'unknown_order',
       (SELECT count(*) FROM order_items i
        WHERE NOT EXISTS (SELECT 1 FROM store_orders o WHERE o.order_id = i.order_id))
UNION ALL SELECT 'order_items', 'unknown_product',
       (SELECT count(*) FROM order_items i WHERE i.product_id IS NULL
          OR NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = i.product_id))
UNION ALL SELECT 'order_items', 'bad_line',
       (SELECT count(*) FROM order_items WHERE quantity IS NULL OR quantity < 1
          OR list_price IS NULL)
UNION ALL SELECT 'stocks', 'bad_quantity',
       (SELECT count(*) FROM stocks WHERE quantity IS NULL OR quantity < 0)
"""
