"""Erased customers leave every layer for good; all else stays as a refresh would make it."""

import os
from datetime import datetime, timezone

import pytest

from lakeforge.entities import ENTITIES
from lakeforge.plans.erasure import erase_customers
from lakeforge.plans.refresh import GOLD_TABLES, SILVER_TABLES, Lakehouse, gold_refresh, silver_refresh
from lakeforge.queries._inputs import raw

STAMPS = ("process_timestamp", "last_updated")
AS_OF = datetime(2025, 6, 1, tzinfo=timezone.utc)


def refresh(lake):
    silver_refresh({name: lake.bronze.read(name) for name in ENTITIES}, lake.silver, AS_OF)
    gold_refresh(lake.silver, lake.gold, AS_OF)


def contents(lake):
    tables = [(lake.silver, t) for t in SILVER_TABLES] + [(lake.gold, t) for t in GOLD_TABLES]
    return {f"{store.layer}.{t}": sorted(map(repr, store.read(t).drop(*STAMPS).collect())) for store, t in tables}


def files(folder):
    return {os.path.join(root, name) for root, _, names in os.walk(folder) for name in names if name.endswith(".parquet")}


@pytest.fixture()
def lake(spark, data_root, scratch):
    lake = Lakehouse(spark, scratch, "e" + os.path.basename(scratch).replace("-", "_"))
    for name in ENTITIES:
        lake.bronze.overwrite(raw(spark, os.path.join(data_root, "odd"), name), name)
    refresh(lake)
    return lake


def test_tables_loaded_by_ingestion_are_refused(spark, scratch):
    os.makedirs(f"{scratch}/raw/customers")
    with open(f"{scratch}/raw/customers/a.csv", "w") as file:  # a made-up customer
        file.write(",".join(ENTITIES["customers"].columns) + "\n1,Ann,Lee,a@b.c,,,,,\n")
    lake = Lakehouse(spark, f"{scratch}/lake", "i" + os.path.basename(scratch).replace("-", "_"))
    lake.ingest(f"{scratch}/raw")
    with pytest.raises(ValueError, match="not written by this store"):
        erase_customers(lake, spark.createDataFrame([(1,)], "customer_id long"))
