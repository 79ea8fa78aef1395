"""The guarded upsert on hand-made rows, for catalog and path targets."""

from datetime import datetime

import pytest
from lakeforge.sources.tables import LayerStore, SchemaChangeError


def ts(n):
    return None if n is None else datetime(2021, 1, 1, 0, 0, n)


TARGET = [(1, "a", ts(10)), (2, "b", ts(10)), (3, "c", ts(10)), (4, "d", ts(10)),
          (5, "e", None), (6, "f", ts(10)), (None, "g", ts(10))]
SOURCE = [(1, "A", ts(11)), (2, None, ts(10)), (3, "C", ts(9)), (5, "E", ts(11)),
          (6, "F", None), (7, "H", ts(1)), (None, "I", ts(11))]
EXPECTED = sorted([(1, "A", ts(11)), (2, None, ts(10)), (3, "c", ts(10)), (4, "d", ts(10)),
                   (5, "e", None), (6, "f", ts(10)), (7, "H", ts(1)), (None, "g", ts(10)),
                   (None, "I", ts(11))], key=repr)
SCHEMA = "k bigint, v string, ts timestamp"


def rows(df):
    return sorted([tuple(r) for r in df.collect()], key=repr)


def test_overwrite_refuses_schema_change_and_keeps_contents(spark, scratch):
    store = LayerStore.fresh(spark, scratch, "bronze")
    store.overwrite(spark.createDataFrame([(1, "a")], "k bigint, v string"), "t")
    store.overwrite(spark.createDataFrame([(2, "b"), (3, "c")], "k bigint, v string"), "t")
    with pytest.raises(SchemaChangeError):
        store.overwrite(spark.createDataFrame([(9,)], "k bigint"), "t")
    assert rows(store.read("t")) == [(2, "b"), (3, "c")]
    changed = store.overwrite(spark.createDataFrame([(9,)], "k bigint"), "t",
                              allow_schema_change=True)
    assert rows(changed) == [(9,)]
