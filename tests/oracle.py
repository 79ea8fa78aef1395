"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

RAW_TABLES = ["brands", "categories", "stores", "staffs", "products", "customers",
              "store_orders", "order_items", "stocks", "returns", "stock_counts"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) if abs(v) < 1e12 else float(f"{v:.12e}")
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else "nan"
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def rows_of_arrow(table, drop=()):
    cols = [c for c in table.column_names if c not in drop]
    data = table.select(cols).to_pylist()
    return cols, sorted((tuple(_norm(r[c]) for c in cols) for r in data), key=repr)


def assert_matches(df, sql: str, folder: str, drop=(), ordered=False):
    """The Spark DataFrame equals the SQL result as a multiset (or in order)."""
    spark_tbl = df.toArrow()
    duck_tbl = duck(folder).sql(sql).arrow()
    if hasattr(duck_tbl, "read_all"):
        duck_tbl = duck_tbl.read_all()
    s_cols, s_rows = rows_of_arrow(spark_tbl, drop)
    d_cols, d_rows = rows_of_arrow(duck_tbl, drop)
    assert s_cols == d_cols, (s_cols, d_cols)
    if ordered:
        s_list = [tuple(_norm(r[c]) for c in s_cols) for r in spark_tbl.to_pylist()]
        d_list = [tuple(_norm(r[c]) for c in d_cols) for r in duck_tbl.to_pylist()]
        assert s_list == d_list
    assert len(s_rows) == len(d_rows), (len(s_rows), len(d_rows))
    diff = [(a, b) for a, b in zip(s_rows, d_rows) if a != b]
    assert not diff, diff[:5]
