"""Near duplicates by SimHash, found by meet-in-the-middle ball hashing.

Two 64-bit fingerprints at most ``2 r`` bits apart both lie within ``r`` bits
of some common value.  So every fingerprint stands for all its variants with up
to ``r`` flipped bits, equal variants meet in one bucket, and fingerprints that
meet are linked.

A variant is a fingerprint XOR a mask, and its bucket is the XOR of its pieces of
``w`` bits each, so a flipped bit flips exactly one of the bucket's ``w`` bits.  The
masks that lead a fingerprint into a bucket are therefore known on both sides of
the shuffle.  A fingerprint travels once to each bucket that holds some of its
variants (``1 + w + w(w-1)/2`` buckets for two flipped bits) and is expanded there,
rather than travelling once per variant.  As every bit of a fingerprint counts, a
crowd of similar ones still spreads over many buckets.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.common import row_hash, saved
from strata.llm.components import components

LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
#: Variants that meet in one bucket, on average; there are at least 2**7 buckets.
VARIANTS_PER_BUCKET = 1 << 26
LEAST_BUCKET_BITS = 7
#: Variants expanded and sorted at a time within a bucket.
VARIANTS_AT_A_TIME = 1 << 22


def fingerprint(text: bytes | None, width: int = 4) -> int:
    """SimHash of the word shingles of one UTF-8 text.

    A-Z are lower-cased, words are runs without ASCII white space, repeated
    shingles count each time, and a text of fewer than ``width`` words is one
    shingle.  A bit is set when more than half of the XXH64 hashes (seed 42)
    have it.  A text without words, or NULL, has fingerprint 0.
    """
    words = (text or b"").translate(LOWER).split()
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    ends = list(accumulate(map(len, words), lambda a, n: a + n + 1))
    starts = [0, *(e + 1 for e in ends)]
    digest = xxhash.xxh64_digest
    ones, total = np.zeros(64, np.int64), max(1, len(words) - width + 1)
    for at in range(0, total, 1 << 15):  # a very long text goes in steps
        stop = min(total, at + (1 << 15))
        last = ends[at + width - 1:stop + width - 1] if len(words) >= width else ends[-1:]
        hashes = b"".join([digest(joined[s:e], 42) for s, e in zip(starts[at:stop], last)])
        ones += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def simhash(docs: DataFrame, width: int = 4) -> DataFrame:
    """Return (doc_id, row, fingerprint) per document: ``row`` hashes the whole
    row, ``fingerprint`` is the SimHash as a signed 64-bit integer."""

    def compute(batches):
        for batch in batches:
            prints = np.array([fingerprint(t, width) for t in batch["text"].cast(pa.binary()).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["row"], pa.array(prints.view(np.int64))], ["doc_id", "row", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", row_hash(docs).alias("row"), "text")
    return rows.mapInArrow(compute, f"doc_id {kind}, row long, fingerprint long")


@lru_cache(maxsize=4)
def _masks(radius: int) -> np.ndarray:
    """All 64-bit masks with at most ``radius`` set bits."""
    return np.array([sum(1 << b for b in bits) for n in range(radius + 1) for bits in combinations(range(64), n)], np.uint64)


def _bucket(values: np.ndarray, bits: int) -> np.ndarray:
    """The XOR of each value's pieces of ``bits`` bits."""
    out = values.copy()
    for at in range(bits, 64, bits):
        out ^= values >> np.uint64(at)
    return out & np.uint64(2**bits - 1)


def _part(values: np.ndarray, bits: int) -> np.ndarray:
    """A second number of ``bits`` bits that divides a bucket: parities of bit ranges."""
    out, width = np.zeros(len(values), np.uint64), 64 // (bits + 1)
    for at in range(bits):
        piece = np.uint64((2**width - 1) << at * width)
        out |= (np.bitwise_count(values & piece).astype(np.uint64) & np.uint64(1)) << np.uint64(at)
    return out


def _grouped(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order that sorts the keys, the distinct keys and where each begins."""
    order = np.argsort(keys, kind="stable")
    distinct, first = np.unique(keys[order], return_index=True)
    return order, distinct, first


def _send(prints: np.ndarray, radius: int, bits: int):
    """Yield lists (buckets, packed fingerprints) for the buckets that hold variants."""
    steps = np.unique(_bucket(_masks(radius), bits))
    own = _bucket(prints, bits)
    size = max(1, (1 << 21) // len(steps))
    for at in range(0, len(prints), size):
        part = prints[at:at + size]
        order, distinct, first = _grouped((own[at:at + size, None] ^ steps[None, :]).ravel())
        packed, ends = part[order // len(steps)].tobytes(), [*first[1:].tolist(), len(order)]
        yield distinct.astype(np.int64), [packed[8 * a:8 * b] for a, b in zip(first.tolist(), ends)]


def _meet(prints: np.ndarray, bucket: int, radius: int, bits: int) -> np.ndarray:
    """Pairs of fingerprints that share a variant in the bucket.

    Fingerprints that share one variant are chained, not paired each with each.
    A bucket with many variants is expanded part by part.
    """
    masks, found = _masks(radius), []
    more = int(len(prints) * len(masks) / len(np.unique(_bucket(masks, bits))) / VARIANTS_AT_A_TIME).bit_length()

    def classes(values):
        order, kinds, first = _grouped(_bucket(values, bits) << np.uint64(more) | _part(values, more))
        return zip(kinds.tolist(), np.split(values[order], first[1:]))

    own_classes, mask_classes = list(classes(prints)), dict(classes(masks))
    for target in range(bucket << more, (bucket + 1) << more):
        variants, origins = [], []
        for kind, own in own_classes:
            if (some := mask_classes.get(kind ^ target)) is not None:
                variants.append((own[:, None] ^ some[None, :]).ravel())
                origins.append(np.repeat(own, len(some)))
        if not variants:
            continue
        variants, origins = np.concatenate(variants), np.concatenate(origins)
        order = np.argsort(variants)
        same = np.flatnonzero(variants[order[1:]] == variants[order[:-1]])
        pairs = np.stack([origins[order[same]], origins[order[same + 1]]], axis=1)
        pairs = pairs[np.bitwise_count(pairs[:, 0] ^ pairs[:, 1]) <= 2 * radius]
        found.append(np.unique(np.sort(pairs, axis=1), axis=0))
    return np.concatenate(found) if found else np.zeros((0, 2), np.uint64)


def bucket_bits(count: int, variants: int) -> int:
    """How many bits number the buckets, for so many fingerprints with so many variants each."""
    return max(LEAST_BUCKET_BITS, (count * variants // VARIANTS_PER_BUCKET).bit_length())


def links(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Link distinct fingerprints (column ``fingerprint``) at most ``max_bits`` apart.

    Returns pairs (a, b) that connect the same fingerprints as all such pairs
    would.  ``max_bits`` must be even, so that both balls have the same radius.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even")
    radius = max_bits // 2
    bits = bucket_bits(prints.count(), len(_masks(radius)))

    def send(batches):
        for batch in batches:
            for buckets, packed in _send(batch["fingerprint"].to_numpy(zero_copy_only=False).view(np.uint64), radius, bits):
                yield pa.RecordBatch.from_arrays([pa.array(buckets), pa.array(packed, pa.binary())], ["bucket", "prints"])

    def meet(key, table):
        prints = np.frombuffer(b"".join(table["prints"].to_pylist()), np.uint64)
        pairs = _meet(prints, key[0].as_py(), radius, bits).view(np.int64)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    sent = prints.select("fingerprint").mapInArrow(send, "bucket long, prints binary")
    return sent.groupBy("bucket").applyInArrow(meet, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, width: int = 4, max_bits: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row per document: doc_id, row (a hash of the whole row),
    fingerprint (signed 64-bit), component_id (the smallest doc_id of the group)
    and root (the group's smallest fingerprint).  Texts without words, NULL ones
    included, have fingerprint 0 and form a group like any other.  A NULL doc_id
    is never a component_id, unless the group has no other.
    """
    prints = saved(simhash(docs, width), "simhash")
    distinct = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")), "simhash-distinct")
    roots = components(links(distinct, max_bits))
    rooted = saved(
        distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
        .select("fingerprint", "doc_id", F.coalesce("root", "fingerprint").alias("root")), "simhash-roots")
    named = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return prints.join(rooted.join(named, "root").select("fingerprint", "component_id", "root"), "fingerprint")


def without_near_duplicates(docs: DataFrame, width: int = 4, max_bits: int = 4) -> DataFrame:
    """Keep one document of each near-duplicate group, whole and unchanged.

    It is the one with the smallest doc_id; among rows that share this doc_id,
    the one with the smallest row hash.  Of rows equal in every column one stays.
    """
    groups = saved(near_duplicates(docs, width, max_bits), "simhash-groups")
    first = groups.groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "row")).alias("k"))
    kept = groups.join(
        first.select("root", F.col("k.row").alias("row"), F.col("k.doc_id").alias("kept_id")), ["root", "row"]
    ).where(F.col("doc_id").eqNullSafe(F.col("kept_id"))).groupBy("row").agg(F.count("*").alias("copies"))
    kept = saved(kept, "simhash-kept")
    rows = docs.withColumn("__row", row_hash(docs))
    once = rows.join(kept.where("copies = 1").select(F.col("row").alias("__row")), "__row", "left_semi")
    many = rows.join(kept.where("copies > 1").select(F.col("row").alias("__row")), "__row", "left_semi")
    return once.unionByName(many.dropDuplicates(["__row"])).select(*docs.columns)
