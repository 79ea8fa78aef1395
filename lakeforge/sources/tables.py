"""Layered tables (bronze, silver, gold) stored as Parquet.

A layer is a database in the session catalog whose tables live under one folder,
``<root>/<layer>/<table>``, so they can be registered again from storage by a later session. A
write puts its files into a new folder, and only when they are complete does the table point to
them (see :mod:`lakeforge.sources.versions`): a write that fails leaves the old rows in place.
Tables laid out by a column can have single partitions replaced; the files of the others stay.
This is a single-writer protocol, not a transaction log.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from lakeforge.sources.versions import (Contents, Layout, contents, file_system, new_folder, partition_value, publish,
                                        remove_unused)

#: Partition column of tables laid out by ranges of a key; readers don't see it.
SLICE = "key_slice"


class SchemaChangeError(ValueError):
    """An overwrite would change a table's schema without permission."""


def path_has_data(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a table: finished writes, or files of another writer.
    Storage errors propagate; they are never taken to mean 'missing'."""
    fs, p = file_system(spark, path)
    if not fs.exists(p):
        return False
    return contents(spark, path) is not None or any(not s.getPath().getName().startswith("_v") for s in fs.listStatus(p))


def _shape(schema: StructType) -> dict[str, str]:
    return {f.name: f.dataType.simpleString() for f in schema.fields}


def check_schema(current: StructType, new: StructType, where: str) -> None:
    old_shape, new_shape = _shape(current), _shape(new)
    if old_shape != new_shape:
        gone = sorted(set(old_shape) - set(new_shape))
        added = sorted(set(new_shape) - set(old_shape))
        changed = sorted(c for c in set(old_shape) & set(new_shape)
                         if old_shape[c] != new_shape[c])
        raise SchemaChangeError(
            f"overwrite of {where} would change its schema (dropped {gone}, added {added}, "
            f"retyped {changed}); pass allow_schema_change=True to accept")


def write_path(df: DataFrame, path: str, partition_by: list[str] | None = None,
               fmt: str = "parquet", allow_schema_change: bool = True) -> DataFrame:
    """Replace the table stored at ``path`` and return it as :func:`read_path` reads it back.
    If the write fails, the old rows stay."""
    spark = df.sparkSession
    if not allow_schema_change and path_has_data(spark, path):
        check_schema(read_path(spark, path, fmt).schema, df.schema, path)
    folder = new_folder(spark, path)
    df.write.format(fmt).partitionBy(*partition_by or []).save(folder)
    publish(spark, folder, df.schema)
    remove_unused(spark, path)
    return read_path(spark, path, fmt)


def read_path(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The table at a path that :func:`write_path` or another writer stored there."""
    now = contents(spark, path)
    return spark.read.format(fmt).load(now.whole if now else path)


class LayerStore:
    """The tables of one layer, as a catalog database over a storage folder."""

    def __init__(self, spark: SparkSession, root: str, layer: str, fmt: str = "parquet",
                 database: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.layer = database or layer
        self.fmt = fmt
        self.location = f"{self.root}/{layer}"
        # Bucketing chosen for a table by this store, kept for later overwrites.
        self.bucketing: dict[str, tuple[list[str], int]] = {}

    @classmethod
    def fresh(cls, spark: SparkSession, root: str, layer: str, fmt: str = "parquet"):
        """A store whose catalog database is unique to this run."""
        return cls(spark, root, layer, fmt, database=f"{layer}_{uuid.uuid4().hex[:10]}")

    def ensure_layer(self) -> None:
        """Create the layer's database on demand."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.layer}` LOCATION '{self.location}'")

    def qualified(self, table: str) -> str:
        return f"`{self.layer}`.`{table}`"

    def table_path(self, table: str) -> str:
        return f"{self.location}/{table}"

    def stored(self, table: str) -> Contents | None:
        """What this store's finished writes left in the table's folder."""
        return contents(self.spark, self.table_path(table))

    def exists(self, table: str) -> bool:
        """Whether the layer holds the table, as its storage tells.

        A new session starts with an empty catalog, and a run may break off between writing a table
        and pointing the catalog to it; such a table is registered first, as it was laid out.
        """
        now = self.stored(table)
        known = self.spark.catalog.tableExists(f"{self.layer}.{table}")
        if now:
            if not known or self._registered_version(table) != now.version:
                self._register(table, now)
            return True
        if known:
            return True
        if not path_has_data(self.spark, self.table_path(table)):
            return False
        self.ensure_layer()
        self.spark.catalog.createTable(f"{self.layer}.{table}", path=self.table_path(table),
                                       source=self.fmt)
        if self._is_partitioned_folder(table):
            self.spark.sql(f"MSCK REPAIR TABLE {self.qualified(table)}")
        return True

    def _registered_version(self, table: str) -> int | None:
        found = self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(table)}").where("key = 'stored_version'").first()
        return int(found["value"]) if found else None

    def _register(self, table: str, now: Contents) -> None:
        """Point the catalog's table to the folders that hold its rows."""
        self.ensure_layer()
        name, layout = self.qualified(table), now.layout
        fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in now.schema)
        parts = f"PARTITIONED BY (`{layout.partition_by}`)" if layout.partition_by else ""
        if layout.buckets:
            self.bucketing.setdefault(table, (layout.bucket_by, layout.buckets))
            columns = ", ".join(f"`{c}`" for c in layout.bucket_by)
            parts = f"CLUSTERED BY ({columns}) SORTED BY ({columns}) INTO {layout.buckets} BUCKETS"
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        self.spark.sql(f"CREATE TABLE {name} ({fields}) USING {self.fmt} {parts} "
                       f"LOCATION '{now.whole or self.table_path(table)}' TBLPROPERTIES ('stored_version' = '{now.version}')")
        if now.partitions:
            def text(value):
                return "NULL" if value is None else "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
            located = " ".join(f"PARTITION (`{layout.partition_by}` = {text(partition_value(part))}) LOCATION {text(folder)}"
                               for part, folder in now.partitions.items())
            self.spark.sql(f"ALTER TABLE {name} ADD {located}")

    def _is_partitioned_folder(self, table: str) -> bool:
        fs, p = file_system(self.spark, self.table_path(table))
        return any("=" in s.getPath().getName() for s in fs.listStatus(p))

    def read(self, table: str) -> DataFrame:
        """The rows of a table, with its columns in the order they were written in."""
        rows, now = self.spark.table(self.qualified(table)), self.stored(table)
        return rows.select(*[c for c in now.schema.names if c != SLICE]) if now else rows

    def read_partitions(self, table: str, values: list[str | None]) -> DataFrame:
        """The rows in the partitions of the given values, as text; only their files are read."""
        layout, rows = self.stored(table).layout, self.spark.table(self.qualified(table))
        column = F.col(layout.partition_by)
        chosen = column.cast("string").isin([v for v in values if v is not None])
        rows = rows.where(F.coalesce(chosen, F.lit(None in values)))
        return rows.select(*self.read(table).columns)

    def overwrite(self, df: DataFrame, table: str, partition_by: list[str] | None = None,
                  allow_schema_change: bool = False, bucket_by: list[str] | None = None,
                  buckets: int | None = None, slice_by: str | None = None,
                  slice_width: int = 1_000_000) -> DataFrame:
        """Replace a table's whole contents, written once.

        A table that exists keeps its schema unless ``allow_schema_change``;
        a refused or failed overwrite leaves the old contents in place.

        ``bucket_by`` with ``buckets`` stores the table hash-bucketed (and
        sorted) on those columns: joins and aggregates on them between tables
        with the same bucket count then read co-located data and shuffle
        neither side.  The choice is kept for later overwrites by this store.

        A table keeps its layout unless another one is given.
        ``partition_by`` (one column) lays the table out in a folder per value.
        ``slice_by`` lays it out by ranges of a key instead, ``slice_width``
        consecutive values each (other types than whole numbers are hashed into
        that many), so that upserts rewrite only the ranges they touch.
        """
        if bucket_by:
            # Bucketed tables are a feature of the catalog's file-source tables.
            self.bucket_table(table, list(bucket_by), buckets)
        if len(partition_by or []) > 1:
            raise ValueError("a table is laid out by one column")
        if self.exists(table) and not allow_schema_change:
            check_schema(self.read(table).schema, df.schema, f"{self.layer}.{table}")
        now = self.stored(table)
        if slice_by:
            layout = Layout(partition_by=SLICE, slice_by=slice_by, slice_width=slice_width)
        elif partition_by:
            layout = Layout(partition_by=partition_by[0])
        elif table in self.bucketing:
            layout = Layout(bucket_by=self.bucketing[table][0], buckets=self.bucketing[table][1])
        else:
            layout = now.layout if now else Layout()
        return self._write(df, table, layout)

    def replace_partitions(self, df: DataFrame, table: str, values: list[str | None]) -> DataFrame:
        """Replace the partitions of the given values (as text) by the rows of ``df``, all of which lie in them.

        Partitions without rows in ``df`` are left empty. The files of all others stay as they are.
        Rows that come :meth:`with_slice` are written by the tasks they are in; others are dealt out first.
        """
        if not values:
            return self.read(table)
        now = self.stored(table)
        check_schema(self.read(table).schema, df.drop(SLICE).schema, f"{self.layer}.{table}")
        return self._write(df, table, now.layout, [name for name in now.partitions if partition_value(name) in values])

    def _write(self, df: DataFrame, table: str, layout: Layout, replaced: list[str] | None = None) -> DataFrame:
        self.ensure_layer()
        folder = new_folder(self.spark, self.table_path(table))
        if SLICE in df.columns:
            self._writer(df).partitionBy(SLICE).save(folder)
        elif layout.slice_by:
            df = df.withColumn(SLICE, slice_of(df, layout))
            self._writer(df.hint("rebalance", SLICE)).partitionBy(SLICE).save(folder)
        elif layout.buckets:
            # One shuffle into the buckets, so each bucket is one file. Only tables can be written
            # in buckets, so the files are written through one that is then taken from the catalog.
            building = f"{table}_building_{uuid.uuid4().hex[:8]}"
            (self._writer(df.repartition(layout.buckets, *layout.bucket_by)).option("path", folder)
             .bucketBy(layout.buckets, *layout.bucket_by).sortBy(*layout.bucket_by).saveAsTable(f"{self.layer}.{building}"))
            self.spark.sql(f"DROP TABLE {self.qualified(building)}")
        elif layout.partition_by:
            # Few files for each partition; large ones are split by their size. Many tasks take part
            # however small the table is, for the time goes into opening files.
            merging = "spark.sql.adaptive.coalescePartitions.enabled"
            before = self.spark.conf.get(merging)
            self.spark.conf.set(merging, "false")
            try:
                self._writer(df.hint("rebalance", layout.partition_by)).partitionBy(layout.partition_by).save(folder)
            finally:
                self.spark.conf.set(merging, before)
        else:
            self._writer(df).save(folder)
        publish(self.spark, folder, df.schema, layout, replaced)
        self._register(table, self.stored(table))
        remove_unused(self.spark, self.table_path(table))
        return self.read(table)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        """A writer of the layer's file format. Tables are written anew at each refresh, so smaller files save much disk traffic."""
        writer = df.write.format(self.fmt)
        return writer.option("compression", "zstd") if self.fmt in ("parquet", "orc") else writer

    def with_slice(self, rows: DataFrame, table: str) -> DataFrame:
        """Rows with the range that each lies in, for a table that is laid out by ranges of a key."""
        return rows.withColumn(SLICE, slice_of(rows, self.stored(table).layout))

    def touched_partitions(self, table: str, rows: DataFrame, keys: list[str]) -> list[str | None] | None:
        """Values (as text) of the partitions that hold the keys of ``rows`` or would take their rows.

        None for a table that is laid out otherwise, and so can only be replaced whole.
        """
        now = self.stored(table)
        if not now or not now.layout.partition_by or now.layout.slice_by not in (None, *keys):
            return None
        if now.layout.slice_by:
            found = rows.select(slice_of(rows, now.layout).cast("string"))
        else:
            column = F.col(now.layout.partition_by).cast("string")
            held = self.read(table).join(rows.select(*keys), keys, "left_semi").select(column)
            found = held.union(rows.select(column)) if now.layout.partition_by in rows.columns else held
        return [r[0] for r in found.distinct().collect()]

    def delete(self, table: str, keys: DataFrame) -> DataFrame:
        """Delete the rows whose value in the only column of ``keys`` occurs there.

        Of a table laid out by a column, only the partitions that hold such rows are rewritten. If
        there are none, nothing is written.
        """
        column = keys.columns[0]
        rows = self.read(table)
        if rows.join(keys, column, "left_semi").isEmpty():
            return rows
        partitions = self.touched_partitions(table, keys, [column])
        if partitions is not None:
            rows = self.read_partitions(table, partitions)
        kept = rows.join(keys, column, "left_anti").select(rows.columns)
        if partitions is not None:
            return self.replace_partitions(kept, table, partitions)
        return self.overwrite(kept, table)

    def bucket_table(self, table: str, columns: list[str], buckets: int | None = None) -> None:
        """Store ``table`` bucketed on ``columns`` from its next write on."""
        if columns and self.fmt == "parquet":
            self.bucketing[table] = (list(columns), int(buckets or self._default_buckets()))

    def _default_buckets(self) -> int:
        return int(self.spark.conf.get("spark.sql.shuffle.partitions"))

    def append(self, df: DataFrame, table: str, partition_by: list[str] | None = None) -> None:
        """Append rows (bronze tables only grow).

        A table loaded by streaming ingestion lists its files in a log that
        other writers don't keep, so appending to one is refused.
        """
        self.ensure_layer()
        fs, log = file_system(self.spark, f"{self.table_path(table)}/_spark_metadata")
        if fs.exists(log):
            raise ValueError(f"{self.layer}.{table} is loaded by ingestion; deliver new rows as files")
        now = self.stored(table)
        if now:
            if now.layout != Layout():
                raise ValueError(f"{self.layer}.{table} has a layout that appending doesn't keep; upsert new rows")
            self._writer(df.select(*now.schema.names)).mode("append").save(now.whole)
            self.spark.catalog.refreshTable(f"{self.layer}.{table}")
            return
        writer = self._writer(df).mode("append").option("path", self.table_path(table))
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.saveAsTable(f"{self.layer}.{table}")


def slice_of(rows: DataFrame, layout: Layout) -> Column:
    """The partition that a row's key lies in; rows without a key share one."""
    key = F.col(layout.slice_by)
    if isinstance(rows.schema[layout.slice_by].dataType, IntegralType):
        number = F.expr(f"`{layout.slice_by}` div {layout.slice_width}")
    else:
        number = F.pmod(F.xxhash64(key), F.lit(layout.slice_width))
    return F.when(key.isNull(), F.lit(-1)).otherwise(number).cast("long")


def range_width(rows: DataFrame, key: str, least: int = 1, ranges: int = 200) -> int:
    """A ``slice_width`` for a whole-number key that lays ``rows`` out in about ``ranges`` ranges at most.

    The time of a write grows with the number of ranges, each of which is a folder, so a larger
    table needs wider ones. No range is made narrower than ``least``.
    """
    low, high = rows.agg(F.min(key), F.max(key)).first()
    return least if low is None else max(least, (high - low) // ranges + 1)
