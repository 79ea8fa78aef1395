"""Layer jobs and storage round trips over the raw tables.

Each job writes its tables under a fresh folder from
:func:`lakeforge.session.scratch_root` and returns a small summary frame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.entities import ENTITIES
from lakeforge.functions.dates import parse_order_day
from lakeforge.plans import insights, star
from lakeforge.plans.cleaners import clean
from lakeforge.plans.refresh import counts_frame, gold_refresh, silver_refresh
from lakeforge.queries import sqlparts as S
from lakeforge.queries._inputs import raw, silver
from lakeforge.session import run_instant, scratch_root
from lakeforge.sources.tables import LayerStore, read_path, write_path


def _silver_from_raw(spark: SparkSession, folder: str, root: str):
    silver = LayerStore.fresh(spark, root, "silver")
    as_of = run_instant()
    counts = silver_refresh({n: raw(spark, folder, n) for n in ENTITIES}, silver, as_of)
    return silver, as_of, counts


def silver_refresh_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the nine silver tables from the raw (bronze) tables."""
    _, _, counts = _silver_from_raw(spark, folder, scratch_root(spark))
    return counts_frame(spark, "silver_table", counts)


def gold_refresh_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild silver, then the nine gold tables from it."""
    root = scratch_root(spark)
    silver, as_of, _ = _silver_from_raw(spark, folder, root)
    counts = gold_refresh(silver, LayerStore.fresh(spark, root, "gold"), as_of)
    return counts_frame(spark, "gold_table", counts)


def path_table_io(spark: SparkSession, folder: str) -> DataFrame:
    """Customers written to a storage path, overwritten there with the same
    rows, and read back by path."""
    root = scratch_root(spark)
    target = f"{root}/customers"
    rows = raw(spark, folder, "customers")
    write_path(rows, target)
    write_path(rows, target, allow_schema_change=False)
    return read_path(spark, target)


def ingest_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    """Products written in one folder per category id, then row counts per
    partition read back from that layout.  A read filtered on one category
    id scans only its folder (``PartitionFilters`` in the plan)."""
    root = scratch_root(spark)
    bronze = LayerStore.fresh(spark, root, "bronze")
    table = bronze.overwrite(raw(spark, folder, "products"), "products",
                             partition_by=[ENTITIES["products"].partition_by])
    return (table.groupBy(F.col("category_id").cast("bigint").alias("category_id"))
            .agg(F.count(F.lit(1)).alias("row_count")))


def sales_year_over_year(spark: SparkSession, folder: str) -> DataFrame:
    """Each store's last 90 days against the same days a year earlier.

    Bronze orders and the sales fact are stored in a folder per order date first, and the report
    reads only the folders of its two windows (``PartitionFilters`` in the plan)."""
    root = scratch_root(spark)
    bronze, gold = LayerStore.fresh(spark, root, "bronze"), LayerStore.fresh(spark, root, "gold")
    given = raw(spark, folder, "store_orders")
    by_day = bronze.overwrite(given.withColumn("order_day", parse_order_day(F.col("order_date"))),
                              "store_orders", partition_by=["order_day"])
    sales = star.fact_sales(silver(spark, folder, "order_items"), clean(by_day.select(given.columns), "store_orders"),
                            raw(spark, folder, "products"), products_repeat=True)
    return insights.sales_year_over_year(gold.overwrite(sales, "fact_sales", partition_by=["order_date"]))


_SILVER_SQL = [("brands", S.SILVER_BRANDS_SQL), ("categories", S.SILVER_CATEGORIES_SQL),
               ("stores", S.SILVER_STORES_SQL), ("staffs", S.SILVER_STAFFS_SQL),
               ("products", S.SILVER_PRODUCTS_SQL), ("customers", S.SILVER_CUSTOMERS_SQL),
               ("orders", S.SILVER_ORDERS_SQL), ("order_items", S.SILVER_ITEMS_SQL),
               ("stocks", S.SILVER_STOCKS_SQL)]
SILVER_REFRESH_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS silver_table, count(*) AS row_count FROM ({sql}) x"
    for name, sql in _SILVER_SQL)
_GOLD_COUNTS = [
    
    
    
]
GOLD_REFRESH_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS gold_table, count(*) AS row_count FROM ({sql}) x"
    for name, sql in _GOLD_COUNTS)
PATH_TABLE_IO_SQL = "SELECT * FROM customers"
INGEST_PARTITIONED_SQL = ("SELECT category_id, count(*) AS row_count FROM products "
                          "GROUP BY category_id")
SALES_YEAR_OVER_YEAR_SQL = f"""
SELECT store_id, revenue::DECIMAL(38,4) AS revenue, revenue_year_before::DECIMAL(38,4) AS revenue_year_before,
       CASE WHEN revenue_year_before <> 0 THEN revenue::DOUBLE / revenue_year_before::DOUBLE - 1 END AS growth
FROM (SELECT store_id,
             coalesce(sum(net_amount) FILTER (WHERE order_date >= DATE '2024-10-03'), 0) AS revenue,
             coalesce(sum(net_amount) FILTER (WHERE order_date <= DATE '2023-12-31'), 0) AS revenue_year_before
      FROM ({S.FACT_SALES_SQL}) f
      WHERE order_date BETWEEN DATE '2024-10-03' AND DATE '2024-12-31'
         OR order_date BETWEEN DATE '2023-10-03' AND DATE '2023-12-31'
      GROUP BY store_id) s
"""
