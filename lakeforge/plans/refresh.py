"""Layer refresh jobs: bronze -> silver -> gold.

Silver and gold tables are rebuilt by overwrite on each run, every table
stamped with one processing instant for the whole run.  The sales fact is
written once and the KPIs are computed from the stored fact, so its joins
run once per refresh.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lakeforge.entities import ENTITIES
from lakeforge.plans import kpis, star
from lakeforge.plans.cleaners import clean
from lakeforge.session import run_instant
from lakeforge.sources.ingest import bronze_tables, ingest_entities
from lakeforge.sources.tables import LayerStore

GOLD_TABLES = ["dim_products", "dim_customers", "dim_stores", "dim_staffs", "fact_sales",
               "fact_inventory", "kpi_daily_revenue", "kpi_top_products", "customer_ltv"]
SILVER_TABLES = [spec.silver_name for spec in ENTITIES.values()]


def counts_frame(spark: SparkSession, label: str, counts: Mapping[str, int]) -> DataFrame:
    return spark.createDataFrame([(k, int(v)) for k, v in counts.items()],
                                 f"{label} string, row_count bigint")


def silver_refresh(bronze: Mapping[str, DataFrame], silver: LayerStore,
                   as_of: datetime | None = None, allow_schema_change: bool = False,
                   buckets: int | None = None) -> dict[str, int]:
    """Clean each bronze table into its silver table, replacing the old contents.

    Orders and order lines are stored bucketed on ``order_id`` with the same
    bucket count (``buckets``, default the shuffle partition count), so the
    sales fact joins them without shuffling either.
    """
    as_of = as_of or run_instant()
    counts = {}
    for name, spec in ENTITIES.items():
        if name not in bronze:
            raise KeyError(f"bronze table {name} is missing")
        written = silver.overwrite(clean(bronze[name], spec, as_of), spec.silver_name,
                                   allow_schema_change=allow_schema_change,
                                   bucket_by=list(spec.silver_bucket_by) or None,
                                   buckets=buckets)
        counts[spec.silver_name] = written.count()
    return counts


def gold_refresh(silver: LayerStore, gold: LayerStore, as_of: datetime | None = None,
                 allow_schema_change: bool = False) -> dict[str, int]:
    """Build the star schema and KPIs from the silver tables.

    A new sales fact keeps the buckets in which silver orders and their lines are joined, so that
    totals of orders need no shuffle. One that exists keeps its layout.
    """
    as_of = as_of or run_instant()
    s = {name: silver.read(name) for name in SILVER_TABLES}

    def put(df: DataFrame, table: str, bucket_by: list[str] | None = None, buckets: int | None = None) -> DataFrame:
        return gold.overwrite(df, table, allow_schema_change=allow_schema_change, bucket_by=bucket_by, buckets=buckets)

    like_lines = (None, None) if gold.exists("fact_sales") else silver.bucketing.get("order_items", (None, None))

    out = {
        "dim_products": put(star.dim_products(s["products"], s["brands"], s["categories"]),
                            "dim_products"),
        "dim_customers": put(star.dim_customers(s["customers"]), "dim_customers"),
        "dim_stores": put(star.dim_stores(s["stores"]), "dim_stores"),
        "dim_staffs": put(star.dim_staffs(s["staffs"]), "dim_staffs"),
        "fact_sales": put(star.fact_sales(s["order_items"], s["orders"], s["products"]),
                          "fact_sales", *like_lines),
        "fact_inventory": put(star.fact_inventory(s["stocks"], as_of), "fact_inventory"),
    }
    fact = gold.read("fact_sales")
    out["kpi_daily_revenue"] = put(kpis.kpi_daily_revenue(fact), "kpi_daily_revenue")
    out["kpi_top_products"] = put(kpis.kpi_top_products(fact), "kpi_top_products")
    out["customer_ltv"] = put(kpis.customer_ltv(kpis.customer_value_metrics(fact),
                                                s["customers"]), "customer_ltv")
    return {name: out[name].count() for name in GOLD_TABLES}


class Lakehouse:
    """The three layers of one lakehouse under a storage root."""

    def __init__(self, spark: SparkSession, root: str, database_prefix: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        prefix = f"{database_prefix}_" if database_prefix else ""
        self.bronze = LayerStore(spark, self.root, "bronze", database=f"{prefix}bronze")
        self.silver = LayerStore(spark, self.root, "silver", database=f"{prefix}silver")
        self.gold = LayerStore(spark, self.root, "gold", database=f"{prefix}gold")
        self.checkpoints = f"{self.root}/_checkpoints/bronze"

    def ingest(self, raw_root: str):
        return ingest_entities(self.spark, raw_root, self.bronze, self.checkpoints)

    def refresh(self, raw_root: str | None = None) -> dict[str, int]:
        """Ingest new files (when ``raw_root`` is given), then rebuild silver
        and gold.  A failing stage raises and stops the later ones."""
        if raw_root is not None:
            self.ingest(raw_root)
        as_of = run_instant()
        silver_refresh(bronze_tables(self.bronze), self.silver, as_of)
        return gold_refresh(self.silver, self.gold, as_of)
