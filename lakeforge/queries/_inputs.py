"""Reading raw entity tables and deriving silver and gold plans from them."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lakeforge.entities import entity
from lakeforge.plans import star
from lakeforge.plans.cleaners import clean


def raw(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """A raw table stored as ``<folder>/<table>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def silver(spark: SparkSession, folder: str, name: str, as_of: datetime | None = None) -> DataFrame:
    """The cleaned (silver) rows of one entity, by entity or silver name."""
    spec = entity(name)
    return clean(raw(spark, folder, spec.name), spec, as_of)


def fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    return star.fact_sales(silver(spark, folder, "order_items"), silver(spark, folder, "orders"),
                           raw(spark, folder, "products"), products_repeat=True)


def dim_products(spark: SparkSession, folder: str) -> DataFrame:
    return star.dim_products(silver(spark, folder, "products"), silver(spark, folder, "brands"),
                             silver(spark, folder, "categories"))
