"""Hand-made rows for the cleaning steps, including odd values."""

from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from lakeforge.operators.columns import ColumnCollisionError, lowercase_columns
from lakeforge.operators.dedup import dedup_available_keys, latest_by_key
from lakeforge.operators.enrich import (add_email_domain, fill_defaults, normalize_order_date,
                                        replace_with_full_name, stamp)


def test_email_domain_cases(spark):
    rows = [("a@b.c",), ("nope",), ("a@b@c",), ("a@",), (None,), ("A@X.Y",), (" x@y.z ",)]
    df = spark.createDataFrame(rows, "email string")
    got = [r.email_domain for r in add_email_domain(df).collect()]
    assert got == ["b.c", None, "b", "", None, "X.Y", "y.z "]


def test_email_domain_without_column_passes(spark):
    df = spark.createDataFrame([(1,)], "id int")
    assert add_email_domain(df).columns == ["id"]


def test_full_name_parts(spark):
    df = spark.createDataFrame([("x", None), (None, None), ("", "y"), (None, "y"), ("A ", "b")],
                               "first_name string, last_name string")
    out = replace_with_full_name(df)
    assert out.columns == ["full_name"]
    assert [r.full_name for r in out.collect()] == ["x", "", " y", "y", "A  b"]


def test_fill_defaults_keeps_decimal_and_ignores_missing(spark):
    df = spark.createDataFrame([(None, float("nan")), (None, 1.5)], "list_price decimal(12,2), d double")
    out = fill_defaults(df, {"list_price": 0, "d": 0, "nothing": 7})
    assert dict(out.dtypes)["list_price"] == "decimal(12,2)"
    assert [(str(r.list_price), r.d) for r in out.collect()] == [("0.00", 0.0), ("0.00", 1.5)]


def test_order_date_forms(spark):
    rows = [("2020-01-02",), ("2020-01-02 10:11:12",), (None,), ("01/02/2020",), ("",),
            ("2021-02-30",), ("2020-1-2",)]
    df = spark.createDataFrame(rows, "order_date string")
    got = [r.order_date for r in normalize_order_date(df).collect()]
    assert got == [date(2020, 1, 2), date(2020, 1, 2), None, None, None, None, None]


def test_order_date_source_is_chosen_per_table(spark):
    df = spark.createDataFrame([(None, "2020-01-02")], "order_date string, created_at string")
    out = normalize_order_date(df).collect()[0]
    assert out.order_date is None and out.created_at == "2020-01-02"
    only_created = spark.createDataFrame([("2020-01-03",)], "created string")
    assert normalize_order_date(only_created).collect()[0].order_date == date(2020, 1, 3)


def test_lowercase_columns_and_collision(spark):
    df = spark.createDataFrame([(1, "x")], "Staff_ID int, First_Name string")
    assert lowercase_columns(df).columns == ["staff_id", "first_name"]
    clash = spark.createDataFrame([(1, 2)], "A int, a int")
    with pytest.raises(ColumnCollisionError, match="A, a"):
        lowercase_columns(clash)


def test_stamp_replaces_with_one_instant(spark):
    as_of = datetime(2025, 2, 1, tzinfo=timezone.utc)
    df = spark.createDataFrame([(1, None), (2, None)], "id int, process_timestamp timestamp")
    out = stamp(df, "process_timestamp", as_of)
    assert out.columns == ["id", "process_timestamp"]
    assert {r.process_timestamp for r in out.collect()} == {datetime(2025, 2, 1)}


def test_latest_version_and_tie_rule(spark):
    t1, t2 = datetime(2021, 1, 1), datetime(2021, 1, 2)
    rows = [(1, "a", t1), (1, "b", t2), (2, "x", t2), (2, None, t2), (2, "w", t2),
            (None, "n1", t1), (None, "n2", t1)]
    df = spark.createDataFrame(rows, "k bigint, v string, ingested_at timestamp")
    got = sorted(latest_by_key(df, ["k"]).collect(), key=lambda r: (r.k is None, r.k))
    assert [(r.k, r.v) for r in got] == [(1, "b"), (2, "x"), (None, "n2")]


def test_latest_version_ignores_input_order(spark):
    rows = [(k % 7, f"v{k % 5}", datetime(2021, 1, 1 + k % 3)) for k in range(200)]
    df = spark.createDataFrame(rows, "k bigint, v string, ingested_at timestamp")
    a = sorted(latest_by_key(df, ["k"]).collect())
    b = sorted(latest_by_key(df.repartition(13).orderBy(F.rand(3)), ["k"]).collect())
    assert a == b


def test_dedup_available_keys_falls_back_to_rows(spark):
    df = spark.createDataFrame([(1, 2), (1, 2), (1, 3)], "a int, b int")
    assert dedup_available_keys(df, ["stock_id"]).count() == 2
    assert dedup_available_keys(df, ["a", "stock_id"]).count() == 1
