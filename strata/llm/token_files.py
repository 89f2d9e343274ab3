"""Token ids in compressed binary files, by patched frames of reference.

Ids are cut into blocks of 256.  A block stores its minimum and packs the
differences from it at a width that covers most of them.  The few that need more
bits are listed apart with their places.  An index of where each block starts lets
a reader decode any stretch without the rest.

A file is a Parquet table of segments, so it can lie in any store that Spark
reads.  Each segment holds whole documents: their ids (``doc_ids``), their lengths
(``lengths``) and the encoded blocks (``blocks``).
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.tokens import encode
from strata.session import job_dir

BLOCK = 256
#: Share of a block's values that the packed width covers.
COVERED = 0.9
#: A segment is closed once it has this many ids.
SEGMENT_IDS = 1 << 18
#: Blocks packed at a time, so that long documents need little memory.
STEP = 1 << 10


def _packed(values: np.ndarray, width: int) -> np.ndarray:
    """The low ``width`` bits of every value, one row of bytes per block."""
    size = 2 if width <= 16 else 4
    bits = np.unpackbits(values.astype(f">u{size}").view(np.uint8).ravel()).reshape(-1, 8 * size)
    return np.packbits(bits[:, 8 * size - width:].ravel()).reshape(len(values), -1)


def _unpacked(raw: np.ndarray, width: int) -> np.ndarray:
    """Inverse of ``_packed``."""
    size = 2 if width <= 16 else 4
    bits = np.zeros((len(raw) * BLOCK, 8 * size), np.uint8)
    bits[:, 8 * size - width:] = np.unpackbits(raw.ravel()).reshape(-1, width)
    return np.packbits(bits.ravel()).view(f">u{size}").reshape(-1, BLOCK)


def pack_ids(ids: np.ndarray) -> bytes:
    """Encode unsigned 32-bit ids.

    Layout, all little-endian: number of ids, number of exceptions; per block its
    minimum, width, first exception and packed start; per exception its place in
    the block and value; the packed bits.
    """
    blocks = -(-len(ids) // BLOCK)
    values = np.zeros(blocks * BLOCK, np.uint32)
    values[:len(ids)] = ids
    if len(ids):
        values[len(ids):] = ids[-1]
    values = values.reshape(blocks, BLOCK)
    least = values.min(axis=1, initial=2**32 - 1).astype("<u4")
    values = values - least[:, None]
    covered = np.partition(values, int(COVERED * (BLOCK - 1)), axis=1)[:, int(COVERED * (BLOCK - 1))] if blocks else np.zeros(0)
    widths = np.ceil(np.log2(covered.astype(np.float64) + 1)).astype(np.uint8)
    rows, places = np.nonzero(values >> np.minimum(widths, 31)[:, None].astype(np.uint32) if blocks else values)
    fits = widths[rows] == 32
    rows, places = rows[~fits], places[~fits]
    first = np.searchsorted(rows, np.arange(blocks)).astype("<u4")
    starts = np.concatenate([[0], np.cumsum(widths.astype(np.int64) * (BLOCK // 8))])
    packed = np.zeros(starts[-1], np.uint8)
    for width in np.unique(widths[widths > 0]).tolist():
        same = np.flatnonzero(widths == width)
        for part in np.split(same, range(STEP, len(same), STEP)):
            packed[starts[part][:, None] + np.arange(width * BLOCK // 8)] = _packed(values[part], width)
    head = np.array([len(ids), len(rows)], "<u4")
    return b"".join(x.tobytes() for x in (head, least, widths, first, starts[:-1].astype("<u8"), places.astype(np.uint8),
                                          values[rows, places].astype("<u4"), packed))


def unpack_ids(data: bytes, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Decode the ids from ``start`` to ``stop``, reading only their blocks."""
    total, exceptions = np.frombuffer(data, "<u4", 2).tolist()
    stop, blocks, at = total if stop is None else min(stop, total), -(-total // BLOCK), 8

    def take(kind, count):
        nonlocal at
        out = np.frombuffer(data, kind, count, at)
        at += out.nbytes
        return out

    least, widths, first, starts = take("<u4", blocks), take("u1", blocks), take("<u4", blocks), take("<u8", blocks)
    places, patches, packed = take("u1", exceptions), take("<u4", exceptions), np.frombuffer(data, np.uint8, -1, at) if at < len(data) else np.zeros(0, np.uint8)
    if stop <= start:
        return np.zeros(0, np.uint32)
    low, high = start // BLOCK, -(-stop // BLOCK)
    values = np.zeros((high - low, BLOCK), np.uint32)
    for width in np.unique(widths[low:high]).tolist():
        same = np.flatnonzero(widths[low:high] == width)
        for part in np.split(same, range(STEP, len(same), STEP)) if width else ():
            raw = packed[starts[part + low][:, None].astype(np.int64) + np.arange(width * BLOCK // 8)]
            values[part] = _unpacked(raw, width)
    one, last = int(first[low]), int(first[high]) if high < blocks else exceptions
    rows = np.repeat(np.arange(blocks), np.diff(np.append(first, exceptions)))[one:last] - low
    values[rows, places[one:last]] = patches[one:last]
    return (values + least[low:high, None]).ravel()[start - low * BLOCK:stop - low * BLOCK]


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int = 2, path: str | None = None) -> str:
    """Encode every text, append ``end_id`` and write all ids by ascending doc_id.

    NULL text is empty; NULL doc_ids come first; equal doc_ids are ordered by text
    hash.  Returns the folder written, a fresh one in the shared folder by default.
    """
    path = path or job_dir(docs.sparkSession, "tokens")
    end = end_id.to_bytes(4, "little")

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before, number = TaskContext.get().partitionId(), 0, 0
        doc_ids, texts, size = [], [], 0

        def close():
            lengths = [len(t) // 4 for t in texts]
            row = {"part": part, "segment": number, "before": before, "doc_ids": doc_ids, "lengths": lengths,
                   "blocks": pack_ids(np.frombuffer(b"".join(texts), "<u4"))}
            return pa.RecordBatch.from_pylist([row], schema=kinds), sum(lengths)

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                texts.append(encode(text.as_py(), tokenizer) + end)
                doc_ids.append(doc_id)
                size += len(texts[-1]) // 4
                if size >= SEGMENT_IDS:
                    row, ids = close()
                    yield row
                    before, number, doc_ids, texts, size = before + ids, number + 1, [], [], 0
        if texts:
            yield close()[0]

    kinds = pa.schema([("part", pa.int32()), ("segment", pa.int32()), ("before", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                       ("lengths", pa.list_(pa.int64())), ("blocks", pa.binary())])
    in_order = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("tie"))
    in_order = in_order.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").select("doc_id", "text")
    in_order.mapInArrow(segments, "part int, segment int, before long, doc_ids array<long>, lengths array<long>, blocks binary").write.parquet(path)
    return path


def read_token_files(spark, path: str, checksums: bool = False) -> DataFrame:
    """Return (doc_id, start, n_tokens, ids) per document from written files.

    ``start`` counts the ids of all documents before it, and ``ids`` holds
    little-endian unsigned 32-bit integers.  With ``checksums`` their CRC-32 comes
    instead, as ``ids_crc32``, so that the ids stay where they are decoded.
    """
    stored = spark.read.schema("part int, segment int, before long, doc_ids array<long>, lengths array<long>, blocks binary").parquet(path)
    sums = stored.select("part", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n).alias("n")).groupBy("part").agg(F.sum("n").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per written part
    offsets = sums.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))

    name, kind = ("ids_crc32", "long") if checksums else ("ids", "binary")

    def documents(batches):
        for batch in batches:
            for start, doc_ids, lengths, blocks in zip(*(batch[c] for c in ("start", "doc_ids", "lengths", "blocks"))):
                raw, ends = memoryview(unpack_ids(blocks.as_py()).tobytes()), np.cumsum(lengths.values.to_numpy())
                starts = ends - lengths.values.to_numpy()
                texts = [raw[4 * s:4 * e] for s, e in zip(starts.tolist(), ends.tolist())]
                last = pa.array(map(zlib.crc32, texts), pa.int64()) if checksums else pa.array(map(bytes, texts), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.values, pa.array(starts + start.as_py()), lengths.values, last], ["doc_id", "start", "n_tokens", name])

    placed = stored.join(F.broadcast(offsets), "part").select((F.col("offset") + F.col("before")).alias("start"), "doc_ids", "lengths", "blocks")
    return placed.mapInArrow(documents, f"doc_id long, start long, n_tokens long, {name} {kind}")
