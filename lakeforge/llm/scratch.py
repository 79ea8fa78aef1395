"""Intermediate tables of one run, kept in storage that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from lakeforge.session import scratch_root
from lakeforge.sources.versions import remove_own_folder


class Scratch:
    """Writes DataFrames as Parquet in a fresh folder, so that lost executors cost no rework."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.root = scratch_root(spark)
        self._paths: dict[int, str] = {}

    def folder(self) -> str:
        return f"{self.root}/{uuid.uuid4().hex[:12]}"

    def keep(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and return it as read back."""
        path = self.folder()
        df.write.parquet(path)
        kept = self.spark.read.schema(df.schema).parquet(path)
        self._paths[id(kept)] = path
        return kept

    def drop(self, kept: DataFrame) -> None:
        """Delete a table that ``keep`` wrote, once nothing reads it any more."""
        remove_own_folder(self.spark, self._paths.pop(id(kept)))
