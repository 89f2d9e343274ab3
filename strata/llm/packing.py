"""Packing documents into training sequences of fixed length.

Pieces are dealt into groups of a few thousand, and each group is packed by
best-fit decreasing.  A lower bound from dual-feasible functions certifies each
group's number of sequences.  Groups that miss their bound exchange pieces and
are packed again; at the end the emptiest sequence of each group is opened and
these remainders are packed together.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.common import saved
from strata.llm.tokens import encode

PIECES_PER_GROUP = 4096
EXCHANGES = 3


def token_pieces(docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 0) -> DataFrame:
    """Cut every document's token ids into pieces of at most ``length``.

    Returns one row per piece: doc_id, piece (from 0), start (ids of the
    document before it), length, and ids (little-endian unsigned 32-bit).
    ``end_id`` closes each document.  Only a longer document is cut; its first
    piece takes the remainder, so the others are full.  NULL text is empty.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start long, length long, ids binary"
    end = end_id.to_bytes(4, "little")

    def rows(batch):
        out = [], [], [], [], []
        for doc, text in enumerate(batch["text"]):
            ids = encode(text.as_py(), tokenizer) + end
            total = len(ids) // 4
            edges = [0, *range((total - 1) % length + 1, total + 1, length)]
            for piece, (start, stop) in enumerate(zip(edges, edges[1:])):
                for column, value in zip(out, (doc, piece, start, stop - start, ids[4 * start:4 * stop])):
                    column.append(value)
        return [batch["doc_id"].take(pa.array(out[0], pa.int64())), pa.array(out[1], pa.int32()),
                pa.array(out[2], pa.int64()), pa.array(out[3], pa.int64()), pa.array(out[4], pa.binary())]

    def cut(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                yield pa.RecordBatch.from_arrays(rows(batch.slice(at, 512)), ["doc_id", "piece", "start", "length", "ids"])

    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def least_sequences(lengths: np.ndarray, capacity: int) -> int:
    """A number of sequences that no packing can go below.

    For each threshold t up to half the capacity, lengths over capacity - t
    count as full, those under t as nothing, and the rest as they are.  These
    functions are dual feasible: what fits one sequence never sums to more than
    its capacity.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)[:capacity + 1]
    number, total = np.cumsum(counts), np.cumsum(counts * np.arange(capacity + 1))
    t = np.arange(capacity // 2 + 1)
    below = np.where(t > 0, total[np.maximum(t - 1, 0)], 0)
    full = number[capacity] - number[capacity - t]
    return int(-(-(full * capacity + total[capacity - t] - below).max() // capacity))


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Put each length, longest first, where it leaves the least room.

    Returns the sequence number and the offset of every piece.
    """
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, opened = 0, 0  # bit r of rooms: some sequence has room r
    for at in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[at])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            number = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, number, opened = capacity, opened, opened + 1
        bins[at], offsets[at] = number, capacity - room
        by_room[room - length].append(number)
        rooms |= 1 << (room - length)
    return bins, offsets


def _packed(pieces: DataFrame, groups: int, seed: int, capacity: int) -> DataFrame:
    """Deal the pieces (key, length) into groups and pack each.

    Adds pack_group, bin, offset, whether the group has more sequences than its
    bound (gap) and whether the piece is in the group's emptiest one (last).
    """

    def pack(table):
        lengths = table["length"].to_numpy()
        bins, offsets = best_fit_decreasing(lengths, capacity)
        fill = np.bincount(bins, weights=lengths)
        gap = len(fill) > least_sequences(lengths, capacity)
        for name, column in (("bin", bins), ("offset", offsets), ("gap", np.full(len(bins), gap)), ("last", bins == fill.argmin())):
            table = table.append_column(name, pa.array(column))
        return table

    dealt = pieces.select("key", "length", F.pmod(F.xxhash64("key", F.lit(seed)), F.lit(groups)).alias("pack_group"))
    return dealt.groupBy("pack_group").applyInArrow(
        pack, "key long, length long, pack_group long, bin long, offset long, gap boolean, last boolean")


def assign_sequences(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Give every piece a sequence_id and its gapless offset there.

    ``pieces`` needs a ``length`` from 1 to ``capacity``; other columns are kept,
    but for one named key.  Equal rows are packed as separate pieces.
    """
    pieces = pieces.drop("key", "sequence_id", "offset")
    keyed = saved(pieces.withColumn("key", F.monotonically_increasing_id()), "pieces")  # written once, so keys stay
    done, rest, step = [], keyed.select("key", "length"), 0
    for step in range(EXCHANGES + 1):
        waiting = rest.count()
        if not waiting:
            break
        groups = -(-waiting // PIECES_PER_GROUP)
        packed = saved(_packed(rest, groups, step, capacity), "packed").withColumn("step", F.lit(step))
        if step == EXCHANGES or groups == 1:
            done.append(packed)
            break
        # Groups at their bound stand, but for their emptiest sequence.
        again = F.col("gap") | F.col("last")
        done.append(packed.where(~again))
        rest = packed.where(again).select("key", "length")
    if not done:
        return keyed.select("*", F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset")).drop("key")
    places = reduce(DataFrame.unionByName, done).select(
        "key", "offset",
        (F.shiftleft(F.col("pack_group") * (EXCHANGES + 1) + F.col("step"), 13) + F.col("bin")).alias("sequence_id"))
    return keyed.join(places, "key").drop("key")
