"""Document fingerprints by winnowing, in DataFrame functions only.

Every run of three words is hashed.  From each window of four neighbouring hashes
the smallest is kept, the rightmost of equal ones, together with its position.
Two texts that share six words in a row therefore share a kept hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Scripts written without spaces between words; each of their characters is a word.
UNSPACED = "".join(rf"\p{{Is{script}}}" for script in (
    "Han Hiragana Katakana Bopomofo Yi Thai Lao Khmer Myanmar Tibetan Tai_Le New_Tai_Lue Tai_Tham Tai_Viet Javanese Balinese").split())
#: Elsewhere a word ends at white space, or after this many characters.  These scripts
#: begin at U+0E00, so a character below that needs no slow look at its script.
WORD = rf"[\S&&[\x00-\u0DFF[^{UNSPACED}]]]{{1,16}}|[\u0E00-\x{{10FFFF}}&&[{UNSPACED}]]"
#: A kept entry is one integer: hash in the upper 40 bits, then the position
#: counted down, so that of equal hashes the rightmost is smallest.
POSITION_BITS = 24
LAST_POSITION = 2**POSITION_BITS - 1
#: Buckets of neighbouring documents: this many times this many, at most.
FANOUT = 64


def _neighbours(column: str, distance: int, combine) -> Column:
    """Combine every element with the one ``distance`` places on, NULL past the end."""
    return F.zip_with(column, F.slice(column, distance + 1, F.size(column)), combine)


def with_fingerprint(docs: DataFrame, text: str, name: str) -> DataFrame:
    """Add the fingerprint of a text column as an array of entries.

    An entry's hash is ``entry >> 24`` and its word position is
    ``LAST_POSITION - (entry & LAST_POSITION)``.  The last runs and windows of a
    text may be shorter, so every text with a word has a fingerprint.  NULL and
    blank texts have an empty one.
    """
    step = f"__{name}"
    keep = F.bitwise_not(F.lit(LAST_POSITION).cast("long"))
    docs = docs.withColumn(step, F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0)))
    for _ in range(2):  # hashes of two words, then of three
        docs = docs.withColumn(step, _neighbours(step, 1, lambda a, b: F.xxhash64(a, b)))
    docs = docs.withColumn(step, F.transform(step, lambda h, at: h.bitwiseAND(keep).bitwiseOR(F.lit(LAST_POSITION) - at % (LAST_POSITION + 1))))
    docs = docs.withColumn(step, _neighbours(step, 1, lambda a, b: F.when(b < a, b).otherwise(a)))
    docs = docs.withColumn(step, _neighbours(step, 2, lambda a, b: F.when(b < a, b).otherwise(a)))
    return docs.withColumn(name, F.array_distinct(step)).drop(step)


def hashes(fingerprint: str) -> Column:
    """The distinct hashes of a fingerprint, without positions."""
    return F.array_distinct(F.transform(fingerprint, lambda entry: F.shiftright(entry, POSITION_BITS)))


def likeness(a: str, b: str) -> Column:
    """Shared hashes over all hashes of two hash sets; 1 for two empty ones."""
    shared = F.size(F.array_intersect(a, b))
    return F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).otherwise(shared / (F.size(a) + F.size(b) - shared))


def _below(cuts: list[int], value: Column) -> Column:
    return F.size(F.filter(F.array(*[F.lit(c).cast("long") for c in cuts]), lambda c: c > value)) if cuts else F.lit(0)


def with_next(docs: DataFrame, columns) -> DataFrame:
    """Put every document beside the next one by descending doc_id, NULL ids last.

    The last document's next is the first.  Equal ids follow each other by text
    hash.  ``columns`` is a function that adds columns to (doc_id, text); each
    column it adds, and text, also comes as ``next_`` that column.

    Documents are dealt into buckets of neighbouring ids.  Each bucket also gets a
    copy of the next bucket's first document, so no sort spans the whole table.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("tie"))
    buckets = min(FANOUT * FANOUT, 16 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    shares = [n / buckets for n in range(1, buckets)]
    cuts = docs.agg(F.percentile_approx("doc_id", shares, 10 * buckets)).first()[0] or []
    cuts = sorted(set(cuts), reverse=True)
    coarse = cuts[FANOUT - 1::FANOUT]
    fine = [cuts[at:at + FANOUT - 1] for at in range(0, len(cuts), FANOUT)] or [[]]
    group = _below(coarse, F.col("doc_id"))
    lists = F.array(*[F.array(*[F.lit(c).cast("long") for c in part]).cast("array<bigint>") for part in fine])
    docs = docs.withColumn("group", group).withColumn("bucket", F.when(F.col("doc_id").isNull(), F.lit(FANOUT * (len(fine) + 1))).otherwise(
        F.col("group") * FANOUT + F.size(F.filter(F.element_at(lists, F.col("group") + 1), lambda c: c > F.col("doc_id"))))).drop("group")

    order = [F.col("doc_id").desc_nulls_last(), F.col("tie").desc()]
    first = docs.groupBy("bucket").agg(F.max(F.struct("doc_id", "tie")).alias("k")).orderBy("bucket").collect()  # one row a bucket
    before = [(r.k.doc_id, r.k.tie, first[at - 1].bucket) for at, r in enumerate(first)]
    heads = spark.createDataFrame(before, "head_id long, head_tie long, into int")
    copies = docs.join(F.broadcast(heads), F.col("doc_id").eqNullSafe(F.col("head_id")) & F.col("tie").eqNullSafe(F.col("head_tie")))
    copies = copies.dropDuplicates(["into"]).select("doc_id", "text", "tie", F.col("into").alias("bucket"), F.lit(True).alias("copy"))
    dealt = docs.withColumn("copy", F.lit(False)).unionByName(copies)
    sorted_docs = dealt.repartition("bucket").sortWithinPartitions("bucket", "copy", *order)
    ready = columns(sorted_docs)
    window = Window.partitionBy("bucket").orderBy("copy", *order)
    added = ["text"] + [c for c in ready.columns if c not in sorted_docs.columns]
    return ready.withColumns({f"next_{c}": F.lead(c).over(window) for c in added}).where("not copy").drop("copy", "bucket", "tie")
