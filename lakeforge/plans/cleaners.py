"""Entity cleaners: bronze rows to silver rows.

Every cleaner lower-cases column names first, applies the entity's own
steps, keeps the latest version of each business key and stamps the run's
processing instant last.  All are lazy DataFrame plans with one shuffle
(the deduplication) each.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from lakeforge.entities import ENTITIES, INGESTED_AT, PROCESS_TIMESTAMP, EntitySpec, entity
from lakeforge.operators.columns import lowercase_columns
from lakeforge.operators.dedup import dedup_available_keys
from lakeforge.operators.enrich import (add_email_domain, fill_defaults, normalize_order_date,
                                        replace_with_full_name, stamp)


def _apply_step(df: DataFrame, step: str, spec: EntitySpec) -> DataFrame:
    if step == "email_domain":
        return add_email_domain(df)
    if step == "full_name":
        return replace_with_full_name(df)
    if step == "fill_defaults":
        return fill_defaults(df, spec.defaults)
    if step == "order_date":
        return normalize_order_date(df)
    raise ValueError(f"unknown cleaning step {step!r}")


def clean(df: DataFrame, spec: EntitySpec | str, as_of: datetime | None = None) -> DataFrame:
    """Clean one entity's bronze rows into silver rows."""
    spec = entity(spec) if isinstance(spec, str) else spec
    out = lowercase_columns(df)
    for step in spec.steps:
        out = _apply_step(out, step, spec)
    out = dedup_available_keys(out, spec.key_candidates, INGESTED_AT, spec.cluster_by)
    return stamp(out, PROCESS_TIMESTAMP, as_of)


def silver_key(spec: EntitySpec | str, columns: list[str]) -> list[str]:
    """The business key a cleaned table is unique on."""
    spec = entity(spec) if isinstance(spec, str) else spec
    return [c for c in spec.key_candidates if c in columns]


def clean_brands(df: DataFrame, as_of: datetime | None = None) -> DataFrame:
    return clean(df, ENTITIES["brands"], as_of)


def clean_categories(df: DataFrame, as_of: datetime | None = None) -> DataFrame:
    return clean(df, ENTITIES["categories"], as_of)


def clean_customers(df: DataFrame, as_of: datetime | None = None) -> DataFrame:
    return clean(df, ENTITIES["customers"], as_of)


def clean_products(df: DataFrame, as_of: datetime | None = None) -> DataFrame:
    return clean(df, ENTITIES["products"], as_of)


def clean_orders(df: DataFrame, as_of: datetime | None = None) -> DataFrame:
    return clean(df, ENTITIES["store_orders"], as_of)


def clean_order_items(df: DataFrame, as_of: datetime | None = None) -> DataFrame:
    return clean(df, ENTITIES["order_items"], as_of)


def clean_staffs(df: DataFrame, as_of: datetime | None = None) -> DataFrame:
    return clean(df, ENTITIES["staffs"], as_of)


def clean_stocks(df: DataFrame, as_of: datetime | None = None) -> DataFrame:
    return clean(df, ENTITIES["stocks"], as_of)


def clean_stores(df: DataFrame, as_of: datetime | None = None) -> DataFrame:
    return clean(df, ENTITIES["stores"], as_of)
