"""Writes that break off harm no table, and small changes leave most files as they are."""

import os

import pytest
from pyspark.sql import functions as F
from lakeforge.sources import versions
from lakeforge.sources.tables import LayerStore
from lakeforge.sources.versions import unused_folders

SCHEMA = "id long, name string, process_timestamp long"
OLD, NEW = [(1, "a", 1), (2, "b", 1)], [(2, "B", 2), (3, "c", 2)]
BOTH = [(1, "a", 1), (2, "B", 2), (3, "c", 2)]


class Broken(Exception):
    """Raised in the place of a step."""


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def files(folder):
    """Data files under a folder, with the time they were written."""
    return {os.path.join(root, name): os.stat(os.path.join(root, name)).st_mtime_ns
            for root, _, names in os.walk(folder) for name in names if name.endswith(".parquet")}


def break_step(monkeypatch, module, step):
    def broken(*args, **kwargs):
        raise Broken(step)
    monkeypatch.setattr(module, step, broken)


def failing_rows(spark):
    """Rows of which the last can't be computed."""
    return spark.range(100).select("id", F.when(F.col("id") < 99, "x").otherwise(F.raise_error(F.lit("broken row"))).alias("name"),
                                   F.lit(5).cast("long").alias("process_timestamp"))


@pytest.mark.parametrize("layout", [{}, {"slice_by": "id", "slice_width": 10}])
def test_deleted_rows_are_in_no_file(spark, scratch, layout):
    store = LayerStore.fresh(spark, scratch, "silver")
    store.overwrite(spark.range(40).withColumn("name", F.concat(F.lit("person "), "id")), "t", **layout)
    left = store.delete("t", spark.createDataFrame([(3,), (77,), (None,)], "id long"))
    assert left.count() == 39
    stored = spark.read.option("recursiveFileLookup", "true").parquet(*files(store.table_path("t")))
    assert stored.where("name = 'person 3'").isEmpty() and stored.count() == 39
    before = files(store.table_path("t"))
    store.delete("t", spark.createDataFrame([(3,)], "id long"))
    assert files(store.table_path("t")) == before


def test_folders_of_earlier_processes_are_listed_and_not_deleted(spark, scratch, monkeypatch):
    store = LayerStore.fresh(spark, scratch, "silver")
    store.overwrite(spark.range(3), "t")
    monkeypatch.setattr(versions, "_made_here", set())
    store.overwrite(spark.range(5), "t")
    assert store.read("t").count() == 5
    assert unused_folders(spark, store.table_path("t")) == [f"{store.table_path('t')}/_v000001"]
    assert os.path.isdir(f"{store.table_path('t')}/_v000001")
