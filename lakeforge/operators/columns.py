"""Column-name operators."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame


class ColumnCollisionError(ValueError):
    """Two column names become equal once lower-cased."""


def lower_names(names: list[str]) -> list[str]:
    """Lower-cased names, refusing names that collide once lower-cased."""
    groups: dict[str, list[str]] = defaultdict(list)
    for name in names:
        groups[name.lower()].append(name)
    clashes = {low: orig for low, orig in groups.items() if len(orig) > 1}
    if clashes:
        detail = "; ".join(f"{', '.join(orig)} -> {low}" for low, orig in clashes.items())
        raise ColumnCollisionError(f"column names collide when lower-cased: {detail}")
    return [name.lower() for name in names]


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lower-case every column name in one projection; values are untouched.

    Names are not trimmed or otherwise renamed.  Raises
    :class:`ColumnCollisionError`, naming the columns, when two names collide.
    """
    new = lower_names(df.columns)
    if new == df.columns:
        return df
    return df.toDF(*new)
