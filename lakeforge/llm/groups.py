"""Grouping linked rows: connected components, and all-against-all work split into blocks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.llm.scratch import Scratch


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each larger neighbour of a node to the smallest node around it."""
    both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionAll(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.join(least, "u").where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    linked = edges.join(least, "a")
    return (linked.select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
            .where("a <> b").distinct())


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Smallest id reachable from every id in the undirected ``edges`` (a, b).

    Returns (id, component), one row per id that occurs in an edge between two different
    ids. Alternates large and small stars until every component is one star; a node with
    very many neighbours is only ever aggregated or joined, so its rows can be split.
    """
    stars = scratch.keep(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                         .where("a > b").distinct())
    before = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        new = scratch.keep(_small_star(_large_star(stars)))
        scratch.drop(stars)
        stars = new
    roots = stars.select(F.col("b").alias("id")).distinct()
    return stars.select(F.col("a").alias("id"), F.col("b").alias("component")).unionAll(
        roots.select("id", F.col("id").alias("component")))


def block_pairs(rows: DataFrame, key: str, id_column: str, per_block: int) -> DataFrame:
    """Deal each group of ``rows`` into blocks and pair the blocks of a group.

    Every two rows with equal ``key`` meet in exactly one result row: both in ``left`` when
    ``right`` is null, else one on each side. A block holds about ``per_block`` rows however
    large its group is. Groups of one row give nothing.
    """
    sizes = rows.groupBy(key).agg(F.count("*").alias("_n")).where("_n > 1")
    members = F.struct(*[c for c in rows.columns if c != key])
    blocks = (rows.join(sizes, key)
              .withColumn("_part", F.pmod(F.xxhash64(id_column), F.ceil(F.col("_n") / per_block)))
              .groupBy(key, "_part").agg(F.collect_list(members).alias("left")))
    others = blocks.select(key, F.col("_part").alias("_other"), F.col("left").alias("right"))
    return (blocks.join(others, key).where("_part <= _other")
            .select("left", F.when(F.col("_part") < F.col("_other"), F.col("right")).alias("right")))


class LocalLinks:
    """Groups of linked rows among some rows at hand."""

    def __init__(self, ids: np.ndarray):
        self.ids = ids
        self.group = np.arange(len(ids))

    def add(self, i: int, others: np.ndarray) -> None:
        """Link row i with each of the others."""
        for group in np.unique(self.group[others]):
            self.group[self.group == group] = self.group[i]

    def edges(self) -> tuple[np.ndarray, np.ndarray]:
        """Each linked row with the smallest id of its group, so that equal groups give equal edges."""
        least = np.full(len(self.ids), np.iinfo(np.int64).max)
        np.minimum.at(least, self.group, self.ids)
        roots = least[self.group]
        linked = roots != self.ids
        return self.ids[linked], roots[linked]
