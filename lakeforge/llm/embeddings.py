"""Near-duplicate vectors by sorted random projections.

Each pass gives every vector a key of concatenated random hashes (the sides of random hyperplanes
that it lies on) and sorts the vectors of a label by it, so that close vectors come to lie near
each other. Neighbours in this order are compared within a bounded window; where more vectors than
a window holds begin with the same hashes, all of them are compared, block by block. The size of
the largest label sets how many hashes must agree and how many passes keep the chance to miss a
pair below a fixed bound, whatever the vectors are.

The passes compare vectors rounded to bytes, with the exact bound of the rounding error, and so
propose every pair that may link. The groups these form are then compared in double precision:
that counts the links, and only such verified links unite vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.llm.groups import LocalLinks, block_pairs, connected_components
from lakeforge.llm.resampling import number_rows
from lakeforge.llm.scratch import Scratch

#: Highest chance to miss a pair whose cosine is the limit itself; closer pairs are missed less often.
MISSED = 1e-6
#: Neighbours that a window reaches, and rows of a group that are compared at a time.
WINDOW, ROWS_PER_BLOCK = 2048, 256
#: Hashes in a sort key.
KEY_BITS = 40
PREPARED = "vec_id long, label long, code binary, vector binary"
#: The vectors that a pass sorts together.
ORDER = ["label", "size", "pass"]


def plan_search(rows: int, least: float) -> tuple[int, int]:
    """How many first hashes a window can be expected to hold, and passes so that any close pair agrees in them once."""
    agreeing = min(KEY_BITS, max(1, math.ceil(math.log2(max(rows, 1) / (WINDOW / 2)))))
    together = (1 - math.acos(max(-1.0, min(least, 1.0))) / math.pi) ** agreeing
    return agreeing, math.ceil(math.log(MISSED) / math.log(1 - together)) if MISSED < 1 - together < 1 else 1


def _prepare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Unit vectors; a null code marks what links with nothing."""
    for batch in batches:
        out = {name: [] for name in ("code", "vector")}
        for label, given in zip(batch["label"], batch["embedding"], strict=True):
            vector = None if given is None or pd.isna(label) else np.asarray(given, np.float64)
            usable = vector is not None and len(vector) and np.isfinite(vector).all() and vector.any()
            if usable:
                vector = vector / np.abs(vector).max()
                vector = vector / np.linalg.norm(vector) + 0.0
            out["code"].append(xxhash.xxh3_128_digest(vector.tobytes()) if usable else None)
            out["vector"].append(vector.tobytes() if usable else None)
        yield pd.DataFrame({"vec_id": batch["vec_id"], "label": batch["label"], **out})


def _sketches(passes: int):
    """Each vector's sort key in every pass, and the vector rounded to bytes with its scale and rounding error."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        normals: dict[int, np.ndarray] = {}
        for batch in batches:
            out = {name: [] for name in ("keys", "rounded", "scale", "error")}
            for vector in map(np.frombuffer, batch["vector"]):
                if len(vector) not in normals:
                    normals[len(vector)] = np.random.default_rng(7).standard_normal((passes * KEY_BITS, len(vector)))
                sides = (normals[len(vector)] @ vector > 0).reshape(passes, KEY_BITS)
                scale = np.abs(vector).max() / 127
                rounded = np.rint(vector / scale)
                out["keys"].append(sides @ (1 << np.arange(KEY_BITS - 1, -1, -1, dtype=np.int64)))
                out["rounded"].append(rounded.astype(np.int8).tobytes())
                out["scale"].append(scale)
                out["error"].append(np.linalg.norm(vector - rounded * scale))
            yield batch[["vec_id", "label"]].assign(size=batch["vector"].map(len), **out)
    return run


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors of equal length as rows."""
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(len(column), -1)


def _propose_links(least: float):
    """Pairs of a cell that may link, reduced to as many as connect the same vectors."""
    def run(cell: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64),) * 2]
        groups = cell.column("group").to_numpy()
        for group in np.unique(groups):
            part = cell.filter(pa.array(groups == group))
            vectors = np.frombuffer(b"".join(part.column("rounded").to_pylist()), np.int8).reshape(len(part), -1)
            vectors = vectors * part.column("scale").to_numpy()[:, None].astype(np.float32)
            error = part.column("error").to_numpy() + 1e-5  # and that of single precision
            links = LocalLinks(part.column("vec_id").to_numpy())
            for start in range(0, len(part), WINDOW):
                rows = slice(start, start + WINDOW)
                # The rounded vectors' product is off by at most both errors and their product.
                near = vectors[rows] @ vectors.T >= least - error[rows, None] * (1 + error) - error
                for i in np.flatnonzero(near.sum(1) > 1):
                    links.add(start + i, np.flatnonzero(near[i]))
            found.append(links.edges())
        return pa.table(dict(zip("ab", map(np.concatenate, zip(*found, strict=True)), strict=True)))
    return run


def _proposed_pairs(firsts: DataFrame, least: float, scratch: Scratch) -> DataFrame:
    """Edges (a, b) that unite the vectors of equal label and length that may link with one another."""
    largest = firsts.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    agreeing, passes = plan_search(largest, least)
    sketches = scratch.keep(firsts.select("vec_id", "label", "vector").mapInPandas(
        _sketches(passes), "vec_id long, label long, size long, keys array<long>, rounded binary, scale double, error double"))
    keyed = sketches.select("vec_id", "label", "size", F.posexplode("keys").alias("pass", "key"))
    sorted_rows = (number_rows(keyed, scratch, *map(F.col, [*ORDER, "key", "vec_id"]))
                   .withColumn("group", F.xxhash64(*ORDER)).withColumn("start", F.shiftright("key", KEY_BITS - agreeing)))
    # A cell holds two adjoining blocks of the order, so every two rows up to a block apart meet.
    block = F.floor(F.col("rank") / WINDOW)
    windows = sorted_rows.select("vec_id", "group", F.explode(F.array(block, block + 1)).alias("cell"))
    # More rows than that with equal first hashes are dealt into parts, of which every two meet.
    crowded = scratch.keep(sorted_rows.groupBy("group", "start").agg(F.ceil(F.count("*") / WINDOW).alias("parts")).where("parts > 1"))
    part, other = F.pmod(F.xxhash64("vec_id"), "parts"), F.col("other")
    crowds = (sorted_rows.join(crowded, ["group", "start"])
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
              .select("vec_id", "group", F.xxhash64("group", "start", F.least(part, other), F.greatest(part, other)).alias("cell")))
    return (windows.unionByName(crowds).join(sketches.select("vec_id", "rounded", "scale", "error"), "vec_id")
            .groupBy("cell").applyInArrow(_propose_links(least), "a long, b long"))


def _verify_links(least: float):
    """For each vector of a pair of blocks, how many of the other side it links with, and the smallest id it is united with there."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(np.zeros(0, np.int64),) * 3]
            for row in range(batch.num_rows):
                left = batch.column(0)[row].values
                alone = not batch.column(1).is_valid()[row].as_py()
                right = left if alone else batch.column(1)[row].values
                near = _matrix(left.field("vector")) @ _matrix(right.field("vector")).T >= least
                if alone:
                    np.fill_diagonal(near, False)
                sides = [left] if alone else [left, right]
                ids, copies = (np.concatenate([side.field(name).to_numpy() for side in sides]) for name in ("vec_id", "copies"))
                links = LocalLinks(ids)
                for i in np.flatnonzero(near.any(1)):
                    links.add(i, np.append(np.flatnonzero(near[i]) + (0 if alone else len(left)), i))
                counts = near @ copies[-len(right) :]
                roots = ids.copy()
                linked, least_ids = links.edges()
                order = np.argsort(ids)
                roots[order[np.searchsorted(ids, linked, sorter=order)]] = least_ids
                found.append((ids, counts if alone else np.concatenate([counts, copies[: len(left)] @ near]), roots))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found, strict=True)], ["vec_id", "links", "root"])
    return run


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """Vectors of equal label whose cosine is ``least`` or more, as groups with link counts.

    ``vectors`` needs ``vec_id`` (unique, not null), ``embedding`` and ``label``. Returns per
    vector: vec_id, n_links (other vectors it links with directly), component_id (smallest
    vec_id reachable by links, itself included) and kept (vec_id = component_id). A null label,
    and a vector that is null, empty, zero or holds null or non-finite numbers, links with
    nothing; neither do vectors of different length. Equal vectors are compared as one.
    """
    scratch = Scratch(vectors.sparkSession)
    given = vectors.select("vec_id", F.col("label").cast("long").alias("label"), F.col("embedding").cast("array<double>").alias("embedding"))
    prepared = scratch.keep(given.repartition(F.col("vec_id")).mapInPandas(_prepare, PREPARED))
    usable = prepared.where(F.col("code").isNotNull())
    classes = usable.groupBy("label", "code").agg(F.min("vec_id").alias("class_id"), F.count("*").alias("copies"))
    firsts = scratch.keep(prepared.join(classes.select(F.col("class_id").alias("vec_id"), "copies"), "vec_id"))

    proposed = scratch.keep(connected_components(_proposed_pairs(firsts, least, scratch), scratch))
    members = (firsts.select("vec_id", "vector", "copies")
               .join(proposed.select(F.col("id").alias("vec_id"), "component"), "vec_id"))
    verified = scratch.keep(block_pairs(members, "component", "vec_id", ROWS_PER_BLOCK)
                            .mapInArrow(_verify_links(least), "vec_id long, links long, root long"))
    counted = verified.groupBy("vec_id").agg(F.sum("links").alias("links"))
    groups = connected_components(verified.select(F.col("vec_id").alias("a"), F.col("root").alias("b")), scratch)
    placed = (classes.join(groups, F.col("class_id") == F.col("id"), "left")
              .join(counted.withColumnRenamed("vec_id", "class_id"), "class_id", "left")
              .select("label", "code", F.coalesce("component", "class_id").alias("component_id"),
                      (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    return (prepared.select("vec_id", "label", "code").join(placed, ["label", "code"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
