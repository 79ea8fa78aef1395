"""Row-preserving cleaning steps: derived columns, defaults, audit stamps."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from lakeforge.functions.dates import parse_order_day
from lakeforge.functions.text import domain_of_email, joined_name

# Columns an order date may arrive under, in order of preference.
ORDER_DATE_SOURCES = ("order_date", "created_at", "created")


def add_email_domain(df: DataFrame, email_col: str = "email",
                     out_col: str = "email_domain") -> DataFrame:
    """Append the email's domain; the email column stays.  A table without
    the email column passes unchanged."""
    if email_col not in df.columns:
        return df
    return df.withColumn(out_col, domain_of_email(email_col))


def replace_with_full_name(df: DataFrame, first: str = "first_name", last: str = "last_name",
                           out_col: str = "full_name") -> DataFrame:
    """Drop the two name columns and append their join as ``full_name``.
    Unless both name columns exist the table passes unchanged."""
    if first not in df.columns or last not in df.columns:
        return df
    return df.withColumn(out_col, joined_name(first, last)).drop(first, last)


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace NULL (and NaN in floating columns) by per-column constants.

    The constant is cast to the column's type, so a decimal price stays a
    decimal.  Defaults for columns the table lacks are ignored.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    exprs = []
    for c in df.columns:
        if c in defaults and defaults[c] is not None:
            value = F.lit(defaults[c]).cast(types[c])
            col = F.col(c)
            if isinstance(types[c], (DoubleType, FloatType)):
                col = F.when(F.isnan(col), None).otherwise(col)
            exprs.append(F.coalesce(col, value).alias(c))
        else:
            exprs.append(F.col(c))
    return df.select(*exprs)


def normalize_order_date(df: DataFrame, target: str = "order_date",
                         sources: Sequence[str] = ORDER_DATE_SOURCES) -> DataFrame:
    """Set ``order_date`` to a DATE parsed from the first source column that
    exists (chosen per table, not per row).  An alternate source column is
    kept; a table with none of them passes unchanged."""
    for src in sources:
        if src in df.columns:
            return df.withColumn(target, parse_order_day(src))
    return df


def stamp(df: DataFrame, col_name: str = "process_timestamp",
          as_of: datetime | None = None) -> DataFrame:
    """Add or replace a processing-time column holding one instant for all
    rows: ``as_of`` when given (an aware datetime), else the query's start."""
    value = F.lit(as_of).cast("timestamp") if as_of is not None else F.current_timestamp()
    return df.withColumn(col_name, value)
