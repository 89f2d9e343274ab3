"""Incremental loading: cursor state derived from Bronze and the cursor filter."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cursor_state(bronze: DataFrame, cursor: str, source: str, resource: str) -> DataFrame:
    """High-water mark of one resource: the greatest non-NULL cursor, how many
    rows hold exactly it, and the last load time.

    The mark itself is one scalar from a partial aggregate; counting the rows
    at it is a second aggregate pass.  No separate watermark table.
    """
    # Carried as epoch microseconds so no time zone touches the value.
    top = bronze.agg(F.max(F.unix_micros(cursor)).alias("m")).first()["m"]
    hit = F.col(cursor) == F.timestamp_micros(F.lit(top)) if top is not None else F.lit(False)
    return bronze.agg(
        F.count_if(hit).cast("bigint").alias("rows_at_max"),
        F.max("_loaded_at").alias("last_loaded_at"),
    ).select(
        F.lit(source).alias("source"),
        F.lit(resource).alias("resource"),
        F.timestamp_micros(F.lit(top).cast("bigint")).alias("cursor_max"),
        "rows_at_max",
        "last_loaded_at",
    )


def incremental_filter(
    incoming: DataFrame,
    loaded: DataFrame,
    cursor: str,
    keys: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """Rows new since the stored cursor, counting boundary ties once.

    Keeps incoming rows with ``cursor >= state`` (``>`` would lose ties at the
    boundary) and removes those whose ``(keys, cursor)`` was already loaded.
    With nothing loaded, every row with a cursor is kept.  Returns
    ``(kept, errors)``; errors are incoming rows whose cursor is NULL.
    """
    state = loaded.agg(F.max(F.unix_micros(cursor)).alias("m")).first()["m"]
    errors = incoming.where(F.col(cursor).isNull())
    candidates = incoming.where(F.col(cursor).isNotNull())
    if state is not None:
        candidates = candidates.where(F.col(cursor) >= F.timestamp_micros(F.lit(state)))
        # Of the loaded rows only those at the stored cursor can match.
        loaded = loaded.where(F.col(cursor) == F.timestamp_micros(F.lit(state)))
    seen = loaded.select(*keys, cursor).where(F.col(cursor).isNotNull()).distinct()
    kept = candidates.join(seen, [*keys, cursor], "left_anti")
    return kept, errors
