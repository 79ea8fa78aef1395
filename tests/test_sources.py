"""CSV reads and incremental ingestion on files written by the test."""

import os

import pytest
from pyspark.sql.types import StructType

from lakeforge.entities import ENTITIES
from lakeforge.sources.csv import infer_csv_schema, read_csv, read_csv_stream
from lakeforge.sources.ingest import IngestError, ingest_entities
from lakeforge.sources.tables import LayerStore


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


BRANDS = "brand_id,brand_name\n"


def test_null_text_quotes_and_blanks(spark, scratch):
    write(f"{scratch}/p/a.csv", 'brand_id,brand_name\n1,"Pipe 16"" - x"\nNULL,NULL\n2,""\n3, pad \n')
    df = read_csv(spark, f"{scratch}/p", ENTITIES["brands"].schema)
    got = [tuple(r) for r in df.collect()]
    assert got == [(1, 'Pipe 16" - x'), (None, None), (2, ""), (3, " pad ")]


def test_swapped_header_fails(spark, scratch):
    write(f"{scratch}/p/b.csv", "brand_name,brand_id\nx,1\n")
    with pytest.raises(Exception):
        read_csv(spark, f"{scratch}/p", ENTITIES["brands"].schema).collect()


def test_stream_reads_each_file_once(spark, scratch):
    write(f"{scratch}/s/a.csv", BRANDS + "1,a\n2,b\n")
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"

    def drain():
        q = (read_csv_stream(spark, f"{scratch}/s", ENTITIES["brands"].schema)
             .writeStream.format("parquet").option("path", out)
             .option("checkpointLocation", ckpt).trigger(availableNow=True).start())
        q.awaitTermination()
        return spark.read.parquet(out).count()

    assert drain() == 2
    assert drain() == 2
    write(f"{scratch}/s/b.csv", BRANDS + "3,c\n")
    assert drain() == 3
    write(f"{scratch}/s/a.csv", BRANDS + "1,edited\n2,b\n")
    assert drain() == 3


def test_ingest_entities_ignores_loose_files_and_raises(spark, scratch):
    raw = f"{scratch}/raw"
    write(f"{raw}/brands/x.csv", BRANDS + "1,a\n")
    write(f"{raw}/notes.txt", "not an entity\n")
    store = LayerStore.fresh(spark, f"{scratch}/lake", "bronze")
    runs = ingest_entities(spark, raw, store, f"{scratch}/ckpt")
    assert [(r.entity, r.rows_added) for r in runs] == [("brands", 1)]
    assert "ingested_at" in store.read("brands").columns
    write(f"{raw}/categories/y.csv", "category_name,category_id\nz,1\n")
    with pytest.raises(IngestError):
        ingest_entities(spark, raw, store, f"{scratch}/ckpt")


def test_infer_schema(spark, scratch):
    write(f"{scratch}/i/a.csv", "store_id,product_id,quantity\n1,2,NULL\n1,3,4\n")
    schema = infer_csv_schema(spark, f"{scratch}/i")
    assert isinstance(schema, StructType)
    assert [f.dataType.simpleString() for f in schema.fields] == ["int", "int", "int"]
