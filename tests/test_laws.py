"""Totals that must reconcile across the gold tables and reports."""

import os

import pytest
from pyspark.sql import functions as F

from lakeforge.queries import quality, reports
from lakeforge.queries._inputs import fact_sales, silver


def total(df, col):
    return df.agg(F.sum(col)).first()[0]


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "odd")


def test_lines_split_into_fact_and_orphans(spark, folder):
    lines = silver(spark, folder, "order_items").count()
    assert fact_sales(spark, folder).count() + reports.orphan_order_lines(spark, folder).count() \
        == lines


def test_distinct_keys_equal_clean_rows(spark, folder):
    report = {r.table_name: r.distinct_keys for r in quality.duplicate_report(spark, folder).collect()}
    assert report["customers"] == silver(spark, folder, "customers").count()
    assert report["order_items"] == silver(spark, folder, "order_items").count()
    assert report["stocks"] == silver(spark, folder, "stocks").count()
