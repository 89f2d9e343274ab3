"""Retrieval over the document corpus: chunks, a term index and BM25 top-k."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.operators import retrieval
from strata.session import job_dir, read_table, table_name

CHUNK_SIZE, CHUNK_OVERLAP, TOP_K = 200, 50, 5


def document_chunks(spark: SparkSession, root: str) -> DataFrame:
    return retrieval.chunk_documents(read_table(spark, root, "documents"), CHUNK_SIZE, CHUNK_OVERLAP)


def chunk_index(spark: SparkSession, root: str) -> DataFrame:
    return retrieval.index_chunks(document_chunks(spark, root))


def best_chunks(spark: SparkSession, root: str) -> DataFrame:
    """Top chunks per benchmark request by BM25."""
    return retrieval.retrieve(document_chunks(spark, root), read_table(spark, root, "benchmark"), TOP_K)


def best_indexed_chunks(spark: SparkSession, root: str) -> DataFrame:
    """Store the term index of the corpus, then answer all benchmark requests from it."""
    name = table_name("chunk_index")
    retrieval.store_index(document_chunks(spark, root), name, job_dir(spark, "chunk_index"))
    return retrieval.search_index(name, read_table(spark, root, "benchmark"), TOP_K)
