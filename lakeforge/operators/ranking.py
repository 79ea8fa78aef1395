"""Exact ranks over a whole table without a single-partition window.

A window with no ``partitionBy`` sends every row to one task.  Here the
values are first reduced to their distinct values with counts (partial
aggregation, so a value held by many rows collapses on the map side), the
distinct values are range-partitioned, and each partition adds its own
running count to the counts of all partitions before it.  Only one row per
partition ever meets in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeforge.session import checkpoint_dir


def competition_rank(df: DataFrame, value_col: str, out_col: str = "rank",
                     descending: bool = False, partitions: int | None = None) -> DataFrame:
    """Add ``out_col`` = 1 + the number of rows whose value comes strictly
    before this row's value in the given order (ties share a rank, as SQL
    ``rank()``).  NULL values get a NULL rank."""
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = F.col("v").desc() if descending else F.col("v").asc()
    counts = (df.where(F.col(value_col).isNotNull())
              .groupBy(F.col(value_col).alias("v")).agg(F.count(F.lit(1)).alias("n")))
    # Range partitions hold disjoint, ordered slices of the distinct values.
    # The slices are pinned by a reliable checkpoint so that the per-slice
    # totals and the rows they offset are computed from the same split.
    checkpoint_dir(spark)
    sliced = (counts.repartitionByRange(n_parts, order)
              .withColumn("slice", F.spark_partition_id())
              .checkpoint(eager=True))
    slice_totals = sliced.groupBy("slice").agg(F.sum("n").alias("slice_n"))
    # One row per slice: the running total over slices is tiny and bounded
    # by the partition count.
    offsets = slice_totals.withColumn(
        "offset", F.coalesce(F.sum("slice_n").over(
            Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    within = Window.partitionBy("slice").orderBy(order).rowsBetween(
        Window.unboundedPreceding, -1)
    ranked = (sliced.join(F.broadcast(offsets.select("slice", "offset")), "slice")
              .withColumn("before", F.coalesce(F.sum("n").over(within), F.lit(0)))
              .select(F.col("v"), (F.col("offset") + F.col("before") + 1).alias(out_col)))
    return df.join(ranked, df[value_col] == ranked["v"], "left").drop("v")
