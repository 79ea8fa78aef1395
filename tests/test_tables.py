"""Layered tables: partitioned overwrite replaces everything, path round trip."""

from lakeforge.sources.tables import LayerStore, range_width, read_path, write_path


def test_partitioned_overwrite_leaves_no_old_partition(spark, scratch):
    store = LayerStore.fresh(spark, scratch, "bronze")
    first = spark.createDataFrame([(1, 1), (2, 2)], "id bigint, category_id bigint")
    store.overwrite(first, "t", partition_by=["category_id"])
    second = spark.createDataFrame([(3, 3)], "id bigint, category_id bigint")
    got = store.overwrite(second, "t", partition_by=["category_id"])
    assert sorted(tuple(r) for r in got.select("id", "category_id").collect()) == [(3, 3)]


def test_path_round_trip_keeps_text_nulls_and_blanks(spark, scratch):
    # Made-up rows with blanks, non-ASCII letters and NULLs.
    rows = [(1, " padded ", None), (2, "ñandú", "x"), (2, "ñandú", "x")]
    df = spark.createDataFrame(rows, "id bigint, name string, note string")
    write_path(df, f"{scratch}/t")
    write_path(df, f"{scratch}/t")
    back = read_path(spark, f"{scratch}/t")
    assert back.schema == df.schema
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)


def test_larger_tables_get_wider_ranges_not_more(spark, scratch):
    ids = spark.range(1_000_000, 4_000_000, 1000)
    width = range_width(ids, "id", least=5_000)
    store = LayerStore.fresh(spark, scratch, "silver")
    assert store.overwrite(ids, "t", slice_by="id", slice_width=width).count() == 3000
    assert len(store.stored("t").partitions) <= 201
    assert range_width(ids.limit(10), "id", least=5_000) == 5_000 == range_width(ids.limit(0), "id", least=5_000)
