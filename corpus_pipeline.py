"""From raw documents to packed training sequences.

Toxic documents and those in no known language are dropped, one document of each
near-duplicate group is kept, sources are mixed to their target weights, and the
result is tokenized and packed.  Each stage's output is written to the shared
folder and read back as the next stage's input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import language, mixing, packing, simhash, toxicity
from strata.llm.common import saved
from strata.llm.queries import TOXIC_FROM, tokenizer_file
from strata.session import read_table, shared_root

#: Below this score no language stands out.
LEAST_LANGUAGE_SCORE = 0.4


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a model learned from all labels calls toxic."""
    shared_root(spark)
    model = toxicity.train(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.score(docs, model, "__score").where(F.col("__score") < TOXIC_FROM).select(*docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without a letter and texts in which no language stands out.

    If no document names its language there is nothing to learn from, and all stay.
    """
    model = language.train(docs)
    if not model.languages:
        return docs
    found = language.identify(docs, model, "__lang_")
    known = (F.col("__lang_pred") != "und") & (F.col("__lang_score") >= LEAST_LANGUAGE_SCORE)
    return found.where(known).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.without_near_duplicates(docs, width=4, max_bits=4)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents towards the target weights of their sources, in random order."""
    return mixing.mix_sources(docs, power=0.5).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and place every piece, with its ids, in sequences of 2048 tokens."""
    pieces = packing.token_pieces(docs, tokenizer_file("byte_bpe_50k.json"), 2048, end_id=0)
    return packing.assign_sequences(pieces, 2048)


STAGES = [
    ("toxicity", drop_toxic),
    ("language ID", keep_known_languages),
    ("SimHash near-dedup", drop_near_duplicates),
    ("mixing sources", mix),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.lower().replace(" ", "-"))
    return docs
