"""Erasing customers: their personal data leaves every layer, their sales stay."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.plans.refresh import Lakehouse
from lakeforge.sources.tables import LayerStore
from lakeforge.sources.versions import unused_folders

#: What the lifetime-value table keeps of an erased customer.
VALUE_COLUMNS = ("customer_id", "total_revenue", "purchase_count", "last_purchase_date", "avg_order_value", "ltv")


@dataclass
class Erased:
    """What the erasure did to one table."""

    layer: str
    table: str
    rows_before: int
    rows_after: int
    erased: int
    #: Older versions that earlier processes wrote; delete them, for they still hold the data.
    left_to_delete: list[str] = field(default_factory=list)


def _blank(store: LayerStore, table: str, requested: DataFrame) -> None:
    """Set the attributes of the requested customers to NULL; writes nothing if they are."""
    rows = store.read(table)
    attributes = [c for c in rows.columns if c not in VALUE_COLUMNS]
    theirs = rows.join(requested, "customer_id", "left_semi")
    if not attributes or theirs.where(F.coalesce(*[F.col(c).cast("string") for c in attributes]).isNotNull()).isEmpty():
        return
    others = rows.join(requested, "customer_id", "left_anti")
    # A row without customer_id never matches, so it stays among the others.
    blank = theirs.select(*[c if c in VALUE_COLUMNS else F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in rows.columns])
    store.overwrite(others.select(rows.columns).unionByName(blank), table)


def erase_customers(lake: Lakehouse, requested: DataFrame) -> list[Erased]:
    """Erase the customers whose ``customer_id`` is in ``requested`` from bronze, silver and gold.

    Their rows go from bronze and silver customers and from ``dim_customers``. In ``customer_ltv``
    they stay with their id and value metrics, as a refresh would leave them; sales don't change.
    Bronze comes first, so a refresh after a broken-off run brings nothing back, and a second run
    finishes it. A bronze table that CSV ingestion loads keeps a log of its files and can't be
    changed here: that raises before anything is erased.
    """
    requested = requested.select("customer_id").where("customer_id is not null").distinct()
    places = [(lake.bronze, "bronze", "customers"), (lake.silver, "silver", "customers"),
              (lake.gold, "gold", "dim_customers"), (lake.gold, "gold", "customer_ltv")]
    for store, _, table in places:
        if store.exists(table) and not store.stored(table):
            raise ValueError(f"{store.layer}.{table} was not written by this store; store it with overwrite first")
    done = []
    for store, layer, table in places:
        if not store.exists(table):
            continue
        rows = store.read(table)
        before, theirs = rows.count(), rows.join(requested, "customer_id", "left_semi").count()
        if table == "customer_ltv":
            _blank(store, table, requested)
        else:
            store.delete(table, requested)
        done.append(Erased(layer, table, before, store.read(table).count(), theirs,
                           unused_folders(lake.spark, store.table_path(table))))
    return done
