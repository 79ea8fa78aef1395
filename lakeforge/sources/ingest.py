"""Incremental ingestion of entity folders into append-only bronze tables.

Each entity folder is a file stream drained with an available-now trigger:
the query processes every file not yet recorded in its checkpoint, appends
the rows with an ``ingested_at`` stamp per micro-batch and stops.  Rerunning
adds nothing; new files add only their rows.  All entities run as parallel
streaming queries; every one is awaited and failures are raised together.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.entities import ENTITIES, INGESTED_AT, EntitySpec
from lakeforge.sources.csv import REJECTED_LINE, infer_csv_schema, read_csv_stream, reject_reason
from lakeforge.sources.tables import LayerStore


# The file that a bronze row came from, where it is kept.
SOURCE_FILE = "source_file"


class IngestError(RuntimeError):
    """One or more entity loads failed."""


@dataclass
class IngestRun:
    entity: str
    rows_before: int
    rows_after: int

    @property
    def rows_added(self) -> int:
        return self.rows_after - self.rows_before


def _table_rows(store: LayerStore, table: str) -> int:
    if not store.exists(table):
        return 0
    store.spark.catalog.refreshTable(f"{store.layer}.{table}")
    return store.read(table).count()


def start_entity_stream(spark: SparkSession, source_dir: str, spec: EntitySpec,
                        store: LayerStore, checkpoint: str, partition_by: str | None = None,
                        options: dict | None = None, set_aside: bool = False):
    """Start (without waiting) the available-now load of one entity folder.

    With ``set_aside``, only lines that fit the schema are loaded, with the file they came from.
    """
    store.ensure_layer()
    stream: DataFrame = read_csv_stream(spark, source_dir, spec.schema, options, set_aside)
    if set_aside:
        stream = (stream.withColumn(SOURCE_FILE, F.col("_metadata.file_path"))
                  .where(F.col(REJECTED_LINE).isNull()).drop(REJECTED_LINE))
    stream = stream.withColumn(INGESTED_AT, F.current_timestamp())
    writer = (stream.writeStream.format(store.fmt).outputMode("append")
              .option("checkpointLocation", checkpoint)
              .option("path", store.table_path(spec.name))
              .trigger(availableNow=True)
              .queryName(f"bronze_{spec.name}"))
    column = partition_by if partition_by is not None else spec.partition_by
    if column:
        writer = writer.partitionBy(column)
    return writer.toTable(f"{store.layer}.{spec.name}")


def start_reject_stream(spark: SparkSession, source_dir: str, spec: EntitySpec, store: LayerStore,
                        checkpoint: str, options: dict | None = None):
    """Start storing the lines of an entity folder that don't fit its schema, in ``<entity>_rejected``.

    Each has its text, the values that could be read, the reason (``bad_value`` or
    ``bad_length``) and its file.
    """
    store.ensure_layer()
    name = f"{spec.name}_rejected"
    lines = read_csv_stream(spark, source_dir, spec.schema, options, set_aside=True)
    rejected = (lines.select("*", reject_reason(F.col(REJECTED_LINE), spec.schema).alias("reason"),
                             F.col("_metadata.file_path").alias(SOURCE_FILE), F.current_timestamp().alias(INGESTED_AT))
                .where(F.col(REJECTED_LINE).isNotNull()))
    return (rejected.writeStream.format(store.fmt).outputMode("append").option("checkpointLocation", checkpoint)
            .option("path", store.table_path(name)).trigger(availableNow=True).queryName(f"bronze_{name}")
            .toTable(f"{store.layer}.{name}"))


def entity_folders(spark: SparkSession, raw_root: str) -> list[str]:
    """Names of the folders directly under ``raw_root``; loose files are ignored.
    Listed through the Hadoop file system, so object stores work too."""
    path = spark._jvm.org.apache.hadoop.fs.Path(raw_root)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return sorted(s.getPath().getName() for s in fs.listStatus(path) if s.isDirectory())


def undeclared_spec(spark: SparkSession, source_dir: str, name: str, store: LayerStore,
                    options: dict | None = None) -> EntitySpec:
    """The spec of an entity that no schema was declared for.

    The first load infers it: whole numbers become BIGINT, other numbers
    DOUBLE, and everything else stays text.  Later loads take the columns of
    the bronze table, so types never change between runs.
    """
    if store.exists(name):
        schema = [(f.name, f.dataType.simpleString()) for f in store.read(name).schema
                  if f.name not in (INGESTED_AT, SOURCE_FILE)]
    else:
        found = infer_csv_schema(spark, source_dir, options={"recursiveFileLookup": "true",
                                                             **(options or {})})
        kinds = {"int": "bigint", "bigint": "bigint", "double": "double"}
        schema = [(f.name, "double" if f.dataType.simpleString().startswith("decimal")
                   else kinds.get(f.dataType.simpleString(), "string")) for f in found]
    return EntitySpec(name, name, ", ".join(f"`{c}` {kind}" for c, kind in schema), ())


def ingest_entities(spark: SparkSession, raw_root: str, store: LayerStore, checkpoint_root: str,
                    specs: Mapping[str, EntitySpec] = ENTITIES,
                    options: dict | None = None, set_aside: bool = False) -> list[IngestRun]:
    """Load every entity folder under ``raw_root`` into its bronze table.

    A folder without a spec gets one from its files (see ``undeclared_spec``).
    A line that doesn't fit its schema fails the load of its entity; with
    ``set_aside`` such lines go to a table ``<entity>_rejected`` and all others
    are loaded, with the name of their file in ``source_file``.
    """
    names = entity_folders(spark, raw_root)
    before = {n: _table_rows(store, n) for n in names}
    started = {}
    failures = {}
    for name in names:
        folder = f"{raw_root.rstrip('/')}/{name}"
        try:
            spec = specs.get(name) or undeclared_spec(spark, folder, name, store, options)
            started[name] = start_entity_stream(
                spark, folder, spec, store,
                f"{checkpoint_root.rstrip('/')}/{name}", options=options, set_aside=set_aside)
            if set_aside:
                rejected = f"{name}_rejected"
                started[rejected] = start_reject_stream(
                    spark, folder, spec, store, f"{checkpoint_root.rstrip('/')}/{rejected}", options)
        except Exception as exc:
            failures[name] = exc
    for name, query in started.items():
        try:
            query.awaitTermination()
            if query.exception() is not None:
                failures[name] = query.exception()
        except Exception as exc:
            failures[name] = exc
    if failures:
        detail = "; ".join(f"{n}: {e}" for n, e in failures.items())
        raise IngestError(f"bronze load failed for {sorted(failures)}: {detail}")
    return [IngestRun(n, before[n], _table_rows(store, n)) for n in names]


def bronze_tables(store: LayerStore, specs: Mapping[str, EntitySpec] = ENTITIES
                  ) -> dict[str, DataFrame]:
    """The bronze tables with columns in declared order (a partitioned
    table stores its partition column last)."""
    out = {}
    for name, spec in specs.items():
        if store.exists(name):
            df = store.read(name)
            out[name] = df.select(*spec.columns, *[c for c in df.columns
                                                  if c not in spec.columns])
    return out
