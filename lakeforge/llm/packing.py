"""Training sequences packed from documents by hierarchical best fit.

The token ids of every piece are stored first; packing moves only their lengths, and the finished
places are joined with the ids. Each partition packs its own pieces by best fit and sends its nearly full bins on as
sequences. The bins that still have room become items of the next round, where the bins of
several partitions are packed together, and so on up a tree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.llm.bpe import encoder, share_definition, text_column
from lakeforge.llm.scratch import Scratch
from lakeforge.llm.words import give_back_memory, text_slices

#: A bin with at most this share of its room left is a finished sequence.
SLACK = 0.01
#: Partitions whose open bins meet in the next round, and open bins that one task may get.
FAN_IN, MOST_BINS = 16, 500_000

PIECE = pa.struct([("piece_id", pa.int64()), ("length", pa.int64()), ("offset", pa.int64())])
BIN = pa.schema([("origin", pa.int64()), ("used", pa.int64()), ("pieces", pa.list_(PIECE))])
BIN_COLUMNS = "origin long, used long, pieces array<struct<piece_id: long, length: long, offset: long>>"
CUT = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())])


def best_fit(sizes: np.ndarray, room: int) -> np.ndarray:
    """A bin number for each item: largest first, each into the fullest bin that holds it."""
    bins = np.zeros(len(sizes), np.int64)
    by_space: list[list[int]] = [[] for _ in range(room + 1)]
    spaces, opened = 0, 0  # bit s of spaces is set while some bin has s places left
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        fitting = spaces >> size
        if fitting:
            space = size + (fitting & -fitting).bit_length() - 1
            chosen = by_space[space].pop()
            if not by_space[space]:
                spaces ^= 1 << space
        else:
            space, chosen = room, opened
            opened += 1
        bins[item] = chosen
        left = space - size
        by_space[left].append(chosen)
        spaces |= 1 << left
    return bins


def _pack(pieces: pa.ListArray, sizes: np.ndarray, room: int, origin: int) -> pa.RecordBatch:
    """Merge lists of pieces into as few bins as best fit makes."""
    bins = best_fit(sizes, room)
    order = np.argsort(bins, kind="stable")
    count = int(bins.max(initial=-1)) + 1
    lists = pieces.take(pa.array(order))
    ends = np.concatenate([[0], np.cumsum(np.bincount(bins, minlength=count))])
    offsets = lists.offsets.to_numpy() - lists.offsets[0].as_py()
    starts, flat = offsets[ends], lists.flatten()
    before = np.concatenate([[0], np.cumsum(flat.field("length").to_numpy())])
    places = before[:-1] - np.repeat(before[starts[:-1]], np.diff(starts))
    flat = pa.StructArray.from_arrays([*flat.flatten()[:-1], pa.array(places)], fields=list(PIECE))
    merged = pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), flat)
    used = np.bincount(bins, weights=sizes, minlength=count).astype(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(np.full(count, origin)), pa.array(used), merged.cast(BIN.field("pieces").type)],
                                      schema=BIN)


def cut(ids: bytes, room: int) -> Iterator[tuple[int, int, int, bytes]]:
    """Number, start, length and ids of each piece of a document's ids."""
    for piece, start in enumerate(range(0, len(ids), 4 * room)):
        part = ids[start : start + 4 * room]
        yield piece, start // 4, len(part) // 4, part


def pack_documents(docs: DataFrame, tokenizer_path: str, room: int = 2048, end_id: int = 0) -> DataFrame:
    """Pack the tokens of all documents into sequences of at most ``room`` tokens.

    ``docs`` needs ``doc_id`` and ``text``; a null text is empty. A document is its tokens and
    ``end_id``; only one longer than ``room`` is cut, into pieces of ``room`` and a rest.
    Returns per piece: doc_id, piece (from 0), start (its document's tokens before it), length,
    ids (little-endian unsigned 32-bit integers), sequence_id and offset (its place in the
    sequence, without gaps from 0). A sequence is the ids of its pieces in the order of offset. Rows with equal doc_id stay apart.

    After a round, no two bins of one group fit into one sequence, so a further round saves at
    most one sequence a group; rounds end when one group is left, or when the open bins of two
    groups would be too many for one task.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark)
    shared = share_definition(spark, tokenizer_path)
    end = end_id.to_bytes(4, "little")

    def cut_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(shared.value)
        for batch in (part for whole in batches for part in text_slices(whole, 1)):
            columns: list[list] = [[] for _ in CUT]
            for doc_id, ids in zip(batch.column(0).to_pylist(), coder.encode(text_column(batch.column(1))), strict=True):
                for found in cut(ids + end, room):
                    for column, value in zip(columns, (doc_id, *found), strict=True):
                        column.append(value)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, CUT, strict=True)], schema=CUT)
        coder.forget()
        give_back_memory()

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, np.int64)
        found = [(batch.column(0).to_numpy(), batch.column(1).to_numpy()) for batch in batches]
        piece_ids, lengths = (np.concatenate([none, *(x[k] for x in found)]) for k in (0, 1))
        pieces = pa.StructArray.from_arrays([pa.array(x) for x in (piece_ids, lengths, np.zeros_like(lengths))], fields=list(PIECE))
        alone = pa.ListArray.from_arrays(pa.array(np.arange(len(pieces) + 1, dtype=np.int32)), pieces)
        yield _pack(alone, lengths, room, TaskContext.get().partitionId())

    def pack_bins(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        if not table.num_rows:
            return table.select(BIN.names)
        order = table.sort_by([("origin", "ascending"), ("used", "descending")])
        lists = order.column("pieces").combine_chunks()
        lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
        return pa.Table.from_batches([_pack(lists, order.column("used").to_numpy(), room, order.column("group")[0].as_py())])

    pieces = scratch.keep(docs.select("doc_id", "text")
                          .mapInArrow(cut_documents, "doc_id long, piece int, start long, length long, ids binary")
                          .withColumn("piece_id", F.monotonically_increasing_id()))
    bins = scratch.keep(pieces.select("piece_id", "length").mapInArrow(pack_partition, BIN_COLUMNS))
    full = F.col("used") >= room * (1 - SLACK)
    finished = bins.where(full)
    waiting = bins.where(~full)
    while True:
        groups, count = waiting.agg(F.countDistinct("origin"), F.count("*")).first()
        fan_in = min(FAN_IN, MOST_BINS * groups // max(count, 1))
        if groups < 2 or fan_in < 2:
            break
        merged = scratch.keep(waiting.withColumn("group", F.floor(F.col("origin") / fan_in))
                              .groupBy("group").applyInArrow(pack_bins, BIN_COLUMNS))
        finished = finished.unionAll(merged.where(full))
        waiting = merged.where(~full)
    sequences = finished.unionAll(waiting).withColumn("sequence_id", F.monotonically_increasing_id())
    places = scratch.keep(sequences.select("sequence_id", F.explode("pieces").alias("p")).select("p.piece_id", "sequence_id", "p.offset"))
    return pieces.join(places, "piece_id").select("doc_id", "piece", "start", "length", "ids", "sequence_id", "offset")
