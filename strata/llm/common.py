"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.session import job_dir


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write a table to the shared folder once and read it back.

    Later steps then start from files that every executor sees, so neither a
    second use nor a lost executor repeats the work before it.
    """
    path = job_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents that no classifier may learn from.

    A NULL id is never held out.
    """
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def row_hash(df: DataFrame) -> Column:
    """64-bit hash of a whole row; equal rows have equal hashes."""
    return F.xxhash64(*[F.to_json(F.struct(F.col(f"`{f.name}`"))) if "map<" in f.dataType.simpleString()
                        else F.col(f"`{f.name}`") for f in df.schema.fields])
