"""Management chains over a parent-pointer table (staff -> manager).

Each member walks up its manager links one level per round, as a join with
the member table.  A walk stops at a NULL manager, at a manager id no member
has (a broken chain) or on reaching a member it already visited (a cycle).
Rounds run until no walk still moves, so their number is the length of the
longest chain.  Each walk keeps the members it reached as an array, which
is also the member's chain of bosses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.session import checkpoint_dir


def walk_chains(members: DataFrame, id_col: str = "staff_id",
                parent_col: str = "manager_id") -> DataFrame:
    """Per member: ``depth`` (links followed that reached a member),
    ``top_id`` (the last member reached), ``broken`` (stopped at an unknown
    manager), ``in_cycle`` (stopped by revisiting) and ``path`` (the members
    reached, itself first, each once).  ``members`` must be unique on
    ``id_col``."""
    spark = members.sparkSession
    links = members.select(F.col(id_col).alias("hit"), F.col(parent_col).alias("after"))
    walks = members.select(
        F.col(id_col).alias("member"), F.col(id_col).alias("at"),
        F.col(parent_col).alias("next"), F.array(F.col(id_col)).alias("path"),
        F.lit(0).alias("depth"), F.lit(False).alias("broken"), F.lit(False).alias("in_cycle"),
        F.col(parent_col).isNotNull().alias("moving"))
    checkpoint_dir(spark)
    walks = walks.checkpoint(eager=True)
    while walks.where("moving").limit(1).count() > 0:
        step = walks.join(links, walks["next"] == links["hit"], "left")
        moving = F.col("moving")
        found = F.col("hit").isNotNull()
        seen = F.array_contains(F.col("path"), F.col("next"))
        advance = moving & found & ~seen
        walks = step.select(
            "member",
            F.when(advance, F.col("next")).otherwise(F.col("at")).alias("at"),
            F.when(advance, F.col("after")).otherwise(F.col("next")).alias("next"),
            F.when(advance, F.concat(F.col("path"), F.array(F.col("next"))))
             .otherwise(F.col("path")).alias("path"),
            (F.col("depth") + F.when(advance, 1).otherwise(0)).alias("depth"),
            (F.col("broken") | (moving & ~found)).alias("broken"),
            (F.col("in_cycle") | (moving & found & seen)).alias("in_cycle"),
            (advance & F.col("after").isNotNull()).alias("moving"),
        ).checkpoint(eager=True)
    return walks.select(F.col("member").alias(id_col), "depth", F.col("at").alias("top_id"),
                        "broken", "in_cycle", "path")
