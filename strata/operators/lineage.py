"""Run lineage stamped on every extracted row."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.keys import hash_key

# Occurrences of one repeated payload are numbered in blocks of this size, so
# a payload repeated millions of times is expanded by many tasks, not one.
OCCURRENCE_BLOCK = 100_000

LINEAGE_COLUMNS = ("run_id", "_extracted_at", "_loaded_at", "_source", "_resource", "_load_id", "_row_id")


@dataclass(frozen=True)
class Run:
    """One load: an opaque id, the extraction time and the load time.

    Operators take it as a value and never read the clock themselves.
    """

    run_id: str
    extracted_at: datetime
    loaded_at: datetime


def _lit_or_col(v: Column | str) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def payload_digest(df: DataFrame, columns: Sequence[str]) -> Column:
    """SHA-256 of a row's payload as JSON (NULL fields kept, UTC times)."""
    opts = {"ignoreNullFields": "false", "timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in columns]), opts), 256)


def load_id(run_id: Column | str, source: Column | str, resource: Column | str) -> Column:
    """Same for all rows of one (run, source, resource); differs between them."""
    return hash_key(_lit_or_col(run_id), _lit_or_col(source), _lit_or_col(resource))


def stamp_lineage(
    df: DataFrame,
    run: Run | None,
    source: Column | str,
    resource: Column | str,
    payload: Sequence[str] | None = None,
) -> DataFrame:
    """Add run, times, source, resource, load id and a row id to every row.

    With ``run`` given, every row belongs to that run; with ``None``, ``df``
    already carries ``run_id``, ``_extracted_at`` and ``_loaded_at`` (a job
    loading several runs at once).  ``_row_id`` hashes the load id, the
    payload digest and the occurrence number among identical payloads, so it
    is unique, non-NULL and the same when the job runs again on the same
    input, even for identical rows.  Identical rows are counted (a partial
    aggregate) and re-expanded in blocks, which keeps a hugely repeated
    payload from landing in one task.
    """
    run_cols = ["run_id", "_extracted_at", "_loaded_at"]
    if run is not None:
        df = df.select(
            *[F.col(c) for c in df.columns if c not in run_cols],
            F.lit(run.run_id).alias("run_id"),
            F.lit(run.extracted_at).cast("timestamp").alias("_extracted_at"),
            F.lit(run.loaded_at).cast("timestamp").alias("_loaded_at"),
        )
    payload = list(payload or [c for c in df.columns if c not in run_cols])
    stamped = df.select(
        *[F.col(c) for c in df.columns],
        _lit_or_col(source).alias("_source"),
        _lit_or_col(resource).alias("_resource"),
    )
    cols = [c for c in stamped.columns if c not in run_cols]
    stamped = stamped.withColumn("_digest", payload_digest(stamped, [*payload, "_source", "_resource"]))
    groups = stamped.groupBy(*run_cols, "_digest").agg(
        F.count(F.lit(1)).alias("_n"), *[F.any_value(c).alias(c) for c in cols]
    )
    blocks = F.sequence(F.lit(0), F.floor((F.col("_n") - 1) / OCCURRENCE_BLOCK).cast("bigint"))
    groups = groups.select(*run_cols, "_digest", "_n", *cols, F.explode(blocks).alias("_blk"))
    # Only digests with more than one block of repeats are spread over tasks.
    many = F.col("_n") > OCCURRENCE_BLOCK
    groups = groups.where(~many).unionByName(groups.where(many).repartition("run_id", "_digest", "_blk"))
    lo = F.col("_blk") * OCCURRENCE_BLOCK + 1
    hi = F.least(F.col("_n"), (F.col("_blk") + 1) * OCCURRENCE_BLOCK)
    rows = groups.select(*run_cols, "_digest", *cols, F.explode(F.sequence(lo, hi)).alias("_occ"))
    lid = load_id(F.col("run_id"), F.col("_source"), F.col("_resource"))
    row_hash = hash_key(lid, F.col("_digest"), F.col("_occ"))
    return rows.select(
        *cols,
        *run_cols,
        lid.alias("_load_id"),
        F.concat(F.substring("_digest", 1, 16), F.lit("-"), F.substring(row_hash, 1, 32)).alias("_row_id"),
    )
