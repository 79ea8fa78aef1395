"""Plan shape: no Python in the relational plans, pruning reaches the scan."""

import contextlib
import io
import os

from pyspark.sql import functions as F
from lakeforge.queries._inputs import raw
from lakeforge.plans.quality import validate
from lakeforge.sources.tables import LayerStore


def plan_text(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_projection_pruned_at_scan(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    tables = {t: raw(spark, folder, t) for t in ("products", "customers", "store_orders",
                                                  "order_items", "stocks")}
    text = plan_text(validate(tables).passing["order_items"])
    # The known-order lookup reads one column of the orders table.
    assert "ReadSchema: struct<order_id:bigint>" in text


def test_partition_pruning(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.01")
    store = LayerStore.fresh(spark, scratch, "bronze")
    table = store.overwrite(raw(spark, folder, "products"), "products",
                            partition_by=["category_id"])
    text = plan_text(table.where(F.col("category_id") == 3))
    assert "PartitionFilters: [isnotnull(category_id" in text


def test_silver_orders_and_lines_join_without_shuffle(spark, data_root, scratch):
    from lakeforge.entities import ENTITIES
    from lakeforge.plans import star
    from lakeforge.plans.refresh import silver_refresh

    folder = os.path.join(data_root, "sf0.01")
    silver = LayerStore.fresh(spark, scratch, "silver")
    silver_refresh({n: raw(spark, folder, n) for n in ENTITIES}, silver)
    # As when neither side is small enough to broadcast.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        fact = star.fact_sales(silver.read("order_items"), silver.read("orders"),
                               silver.read("products"))
        text = plan_text(fact)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "Bucketed: true" in text
    assert "hashpartitioning(order_id" not in text
