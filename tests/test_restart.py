"""Stored tables are found again by a session whose catalog is empty."""

import os
import time

import pytest
from lakeforge.sources.ingest import IngestError, ingest_entities
from lakeforge.sources.tables import LayerStore, SchemaChangeError


def forget(spark, store, table):
    """Take a table out of the catalog, as after a restart; its files stay."""
    spark.sql(f"DROP TABLE {store.qualified(table)}")
    return LayerStore.fresh(spark, store.root, store.location.rpartition("/")[2])


def rows(spark, *values):
    return spark.createDataFrame(values, "id long, name string, process_timestamp long")


def test_schema_change_is_refused_in_a_later_session(spark, scratch):
    store = LayerStore.fresh(spark, scratch, "silver")
    store.overwrite(rows(spark, (1, "a", 1)), "t")
    later = forget(spark, store, "t")
    with pytest.raises(SchemaChangeError):
        later.overwrite(spark.range(3), "t")
    assert later.read("t").count() == 1


def test_buckets_are_restored(spark, scratch):
    store = LayerStore.fresh(spark, scratch, "silver")
    store.overwrite(rows(spark, (1, "a", 1), (2, "b", 1)), "t", bucket_by=["id"], buckets=4)
    later = forget(spark, store, "t")
    assert later.exists("t") and later.bucketing["t"] == (["id"], 4)
    assert [c.name for c in spark.catalog.listColumns(f"{later.layer}.t") if c.isBucket] == ["id"]
    assert sorted(r.id for r in later.read("t").collect()) == [1, 2]


def deliver(folder, name, text, age_days=0):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w") as file:
        file.write(text)
    then = time.time() - 86400 * age_days
    os.utime(path, (then, then))


def test_late_files_and_undeclared_folders_are_loaded(spark, scratch):
    raw, store = f"{scratch}/raw", LayerStore.fresh(spark, scratch, "bronze")

    def load():
        return {r.entity: r.rows_added for r in ingest_entities(spark, raw, store, f"{scratch}/checkpoints")}

    deliver(f"{raw}/brands", "new.csv", "brand_id,brand_name\n1,One\n")
    deliver(f"{raw}/promotions", "a.csv", "code,percent,since\n7,2.5,2024-01-01\n")
    assert load() == {"brands": 1, "promotions": 1}
    deliver(f"{raw}/brands", "old.csv", "brand_id,brand_name\n2,Two\n", age_days=30)
    deliver(f"{raw}/promotions", "b.csv", "code,percent,since\n8,3,soon\n")
    assert load() == {"brands": 1, "promotions": 1}
    assert load() == {"brands": 0, "promotions": 0}
    found = store.read("promotions")
    assert dict(found.dtypes) == {"code": "bigint", "percent": "double", "since": "string", "ingested_at": "timestamp"}
    assert sorted(r.since for r in found.collect()) == ["2024-01-01", "soon"]
    with pytest.raises(ValueError, match="loaded by ingestion"):
        store.append(found, "promotions")


def test_lines_that_do_not_fit_are_set_aside(spark, scratch):
    raw, store = f"{scratch}/raw", LayerStore.fresh(spark, scratch, "bronze")
    # Made-up lines: a word for a number, a field too few, one too many, and quoted commas.
    deliver(f"{raw}/brands", "a.csv", 'brand_id,brand_name\n1,One\nx,Two\n3\n4,Four,!\n5,"Five, ""5"""\nNULL,NULL\n')
    for _ in range(2):  # the second run finds nothing new
        ingest_entities(spark, raw, store, f"{scratch}/checkpoints", set_aside=True)
    loaded = store.read("brands")
    assert sorted(((r.brand_id, r.brand_name) for r in loaded.collect()), key=str) == [(1, "One"), (5, 'Five, "5"'), (None, None)]
    assert loaded.where("source_file not like '%/brands/a.csv'").isEmpty()
    rejected = sorted((r.rejected_line, r.reason) for r in store.read("brands_rejected").collect())
    assert rejected == [("3", "bad_length"), ("4,Four,!", "bad_length"), ("x,Two", "bad_value")]
    with pytest.raises(IngestError):
        ingest_entities(spark, raw, LayerStore.fresh(spark, f"{scratch}/strict", "bronze"), f"{scratch}/strict-checkpoints")
