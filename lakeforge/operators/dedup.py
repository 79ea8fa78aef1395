"""Deduplication operators.

``latest_by_key`` keeps one row per business key: the row with the greatest
version column, ties going to the remaining columns in column order, each
descending with NULLs after values (text compares by code points).  The rule
is a total order on rows, so the result does not depend on input order or
partitioning.

Both plans reduce each key to at most one row per input partition before
the shuffle, so a hot key or a large group of copies (say a third of all
rows) never reaches one task whole.

``distinct_rows`` has hardly anything to reduce before the shuffle, for most
rows differ.  It deals them out to as many tasks as the table needs, so that
what a task holds doesn't grow with the table.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StructType, ArrayType, DataType

_LATEST = "__latest"
_RN = "__version_rank"
#: Rows that a task should compare at most, and those that are worth a task of their own.
MOST_ROWS, FEW_ROWS = 500_000, 50_000


def _orderable(dt: DataType) -> bool:
    if isinstance(dt, MapType):
        return False
    if isinstance(dt, StructType):
        return all(_orderable(f.dataType) for f in dt.fields)
    if isinstance(dt, ArrayType):
        return _orderable(dt.elementType)
    return True


def latest_by_key(df: DataFrame, keys: Sequence[str], version_col: str | None = "ingested_at",
                  order_cols: Sequence[str] | None = None,
                  cluster_by: Sequence[str] = (), method: str = "window") -> DataFrame:
    """One row per distinct key: the latest version of that key.

    ``keys`` may be composite; NULL key values form one group per distinct
    combination.  ``version_col`` ranks first (when present), then the other
    non-key columns in table order, or ``order_cols`` when given.  Columns
    that cannot be ordered (maps) do not take part in the tie rule.

    ``method="window"`` keeps the first row of each key in the tie order
    (``row_number() == 1``); Spark runs a partial group limit before the
    shuffle, so each map partition sends at most one row per key.
    ``method="aggregate"`` takes a grouped ``max`` over a struct of the row,
    also partially aggregated before the shuffle; Catalyst can prune it to a
    plain distinct when only the key is used later.

    ``cluster_by`` (a subset of the key) shuffles on those columns only, so a
    later join or aggregate on them reuses the partitioning.  It gives up the
    map-side reduction, so use it only where no key can hold many rows.
    """
    keys = list(keys)
    if not keys:
        return distinct_rows(df)
    missing = [k for k in keys if k not in df.columns]
    if missing:
        raise ValueError(f"key columns not in table: {missing}")
    rest = [c for c in df.columns if c not in keys]
    if not rest:
        return df.select(*keys).dropDuplicates()
    if order_cols is None:
        ordering = ([version_col] if version_col in rest else []) + \
                   [c for c in rest if c != version_col]
    else:
        ordering = list(order_cols) + [c for c in rest if c not in order_cols]
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    ranked = [c for c in ordering if _orderable(types[c])]
    if method == "window" and not cluster_by:
        w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in ranked])
        return (df.withColumn(_RN, F.row_number().over(w)).where(F.col(_RN) == 1)
                .drop(_RN))
    if method not in ("window", "aggregate"):
        raise ValueError(f"unknown dedup method {method!r}")
    carried = [c for c in ordering if c not in ranked]
    # Field names are positional so that every column name is allowed.
    fields = [F.col(c).alias(f"f{i}") for i, c in enumerate(ranked + carried)]
    packed = F.struct(*fields)
    if carried:
        agg = F.max_by(packed, F.struct(*[F.col(c) for c in ranked]))
    else:
        agg = F.max(packed)
    source = df
    if cluster_by:
        if not set(cluster_by) <= set(keys):
            raise ValueError("cluster_by must be part of the key")
        source = df.repartition(*cluster_by)
    grouped = source.groupBy(*keys).agg(agg.alias(_LATEST))
    names = ranked + carried
    pos = {c: i for i, c in enumerate(names)}
    return grouped.select(*[
        F.col(c) if c in keys else F.col(f"{_LATEST}.f{pos[c]}").alias(c)
        for c in df.columns
    ])


def dealt_out(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The rows dealt out by ``columns`` to tasks that get about ``MOST_ROWS`` each at most.

    Groupings by these and further columns then need no other shuffle, and hold no more than a
    task's rows.  The rows are counted first, which takes only the footers of a stored table.
    Rows equal in ``columns`` meet in one task, however many they are; groupings that outgrow
    its memory go on from disk.
    """
    rows = df.count()
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tasks = max(ceil(rows / MOST_ROWS), min(ceil(rows / FEW_ROWS), usual), 2)
    return df.repartition(tasks, *columns)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Each distinct row once, comparing every column (NULL equals NULL)."""
    return dealt_out(df, df.columns).dropDuplicates()


def present_keys(df: DataFrame, candidates: Sequence[str]) -> list[str]:
    """The candidate key columns the table has, in candidate order."""
    return [c for c in candidates if c in df.columns]


def dedup_available_keys(df: DataFrame, candidates: Sequence[str],
                         version_col: str | None = "ingested_at",
                         cluster_by: Sequence[str] = ()) -> DataFrame:
    """Latest version per key made of whichever candidates exist; with none,
    whole-row deduplication."""
    keys = present_keys(df, candidates)
    if not keys:
        return distinct_rows(df)
    cluster = [c for c in cluster_by if c in keys]
    return latest_by_key(df, keys, version_col, cluster_by=cluster)
