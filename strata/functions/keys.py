"""Row keys, hashed surrogate keys and the recency order of Bronze rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lineage columns that order versions of a record, newest last.  The run id is
# never part of it: ids are opaque and a replay gives old data a new one.
RECENCY = ("_extracted_at", "_loaded_at", "_row_id")

# Written for a NULL part of a hashed key.  Every non-NULL part starts with
# its length in digits, so no text can produce this marker.
NULL_PART = "~"


def recency(*cols: str) -> Column:
    """Struct that compares rows by the given lineage columns, in order."""
    return F.struct(*[F.col(c) for c in (cols or RECENCY)])


def row_key(key: Column | str, run: Column | str = "run_id") -> Column:
    """Business key plus run: ``id || '|' || run_id``; NULL if either is NULL."""
    key = F.col(key) if isinstance(key, str) else key
    run = F.col(run) if isinstance(run, str) else run
    return F.concat(key.cast("string"), F.lit("|"), run.cast("string"))


def _part(c: Column) -> Column:
    text = c.cast("string")
    return F.when(text.isNull(), F.lit(NULL_PART)).otherwise(
        F.concat(F.length(text).cast("string"), F.lit(":"), text)
    )


def hash_key(*cols: Column | str) -> Column:
    """Lower-case hex SHA-256 over length-prefixed parts.

    Each part is written as ``{length}:{text}``; a NULL part as a marker no
    text can produce.  Equal parts give equal keys, ``('a', NULL)`` and
    ``(NULL, 'a')`` differ, and moving a boundary between parts changes the
    key.  Give timestamps as ``unix_micros`` so keys do not depend on the
    session time zone.
    """
    parts = [_part(F.col(c) if isinstance(c, str) else c) for c in cols]
    return F.sha2(F.concat(*parts), 256)
