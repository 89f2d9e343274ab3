"""The corpus operators applied to whole tables with production parameters.

Each function takes the Spark session and the folder that holds the Parquet
tables, and returns the operator's full result.  Token ids, spans and files are
summarised by checksums and counts, so results can be compared cheaply.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import language, licenses, mixing, packing, quality, resharding, simhash, token_files, toxicity, vector_search, winnowing
from strata.llm.common import held_out
from strata.session import read_table, shared_root

#: A document is called toxic from this score on.
TOXIC_FROM = 0.3


def tokenizer_file(name: str) -> str:
    """A public tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its SimHash (hex) and its near-duplicate group."""
    groups = simhash.near_duplicates(read_table(spark, root, "documents"), width=4, max_bits=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """The corpus with every source repeated towards the square root of its size."""
    return mixing.mix_sources(read_table(spark, root, "documents"), power=0.5)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    pieces = packing.token_pieces(read_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"), 2048, end_id=0)
    pieces = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.assign_sequences(pieces, 2048).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document, learned without the held-out quarter."""
    shared_root(spark)
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    model = toxicity.train(docs, labels.where(~held_out(F.col("doc_id"))))
    scored = toxicity.score(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best inner products for every vector whose id is divisible by 20."""
    vectors = vector_search.quantized(read_table(spark, root, "embeddings"), 64.0)
    return vector_search.top_k(vectors, vectors.where("vec_id % 20 = 0"), 20)


def fingerprints_after_edit(spark: SparkSession, root: str) -> DataFrame:
    """How well fingerprints recognise a text whose last third was replaced.

    The replacement is the beginning of the next document.  near_edited compares
    the text with its edited form, near_next with the unrelated next document.
    """

    def fingerprinted(docs: DataFrame) -> DataFrame:
        return winnowing.with_fingerprint(docs, "text", "entries").withColumn("kept", winnowing.hashes("entries"))

    def part(text: str, start, length: Column) -> Column:
        return F.substring(F.coalesce(text, F.lit("")), F.lit(start), length)

    docs = winnowing.with_next(read_table(spark, root, "documents"), fingerprinted)
    docs = docs.withColumn("n_chars", F.char_length(F.coalesce("text", F.lit("")))).withColumn("cut", F.floor(F.col("n_chars") / 3).cast("int"))
    docs = docs.withColumn("edited", F.concat(part("text", 1, F.col("n_chars") - F.col("cut")), part("next_text", 1, F.col("cut"))))
    docs = winnowing.with_fingerprint(docs, "edited", "edited_entries").withColumn("edited_kept", winnowing.hashes("edited_entries"))
    written = lambda entries: F.array_join(F.transform(entries, F.hex), " ")
    return docs.select(
        "doc_id", F.col("n_chars").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        written("entries").alias("fingerprint"), written("edited_entries").alias("edited_fingerprint"),
        winnowing.likeness("kept", "edited_kept").alias("near_edited"), winnowing.likeness("kept", "next_kept").alias("near_next"))


def token_file_contents(spark: SparkSession, root: str) -> DataFrame:
    """Write all token ids to compressed files and say what they hold per document."""
    path = token_files.write_token_files(read_table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=2)
    return token_files.read_token_files(spark, path, checksums=True)


def predicted_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned without the held-out quarter."""
    docs = read_table(spark, root, "documents")
    model = language.train(docs.where(~held_out(F.col("doc_id"))))
    return language.identify(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"), F.col("lang_ambiguous").alias("ambiguous"))


def resharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite the documents as 24 shards of near equal bytes and list their rows."""
    shards = resharding.reshard(read_table(spark, root, "documents"), 24, row_bytes=8)
    text = F.coalesce("text", F.lit(""))
    return shards.select("doc_id", (F.octet_length(text) + F.lit(8).cast("long")).alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
                         F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "moved")


def license_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    found = licenses.scan_licenses(read_table(spark, root, "documents"))
    exact = F.filter("matches", lambda m: m["exact"])
    labels = lambda matches: F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")
    starts = F.transform(exact, lambda m: m["start"])
    return found.select(
        "doc_id", "n_words", F.size(exact).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(exact).alias("base_labels"), labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m["share"])), F.lit(0.0)).alias("score"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are worth keeping once their bad lines are gone."""
    return quality.judged(read_table(spark, root, "documents").select("doc_id", "text")).select(
        "doc_id", "measures.*", "base_failed", "kept", F.col("cleaned.lost").alias("lost"))
