"""History rules over append-only Bronze: current rows, snapshots, as-of
state, and type-1 / type-2 dimensions.

"Newest" means the greatest ``(_extracted_at, _loaded_at, _row_id)``: a replay
keeps its old extraction time, so replaying old data never undoes newer data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.keys import RECENCY, hash_key, recency


def current_rows(
    history: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str] | None = None,
    order: Sequence[str] = RECENCY,
) -> DataFrame:
    """Newest row per business key.

    A grouped ``max_by`` rather than a ranking window: the aggregate is
    computed partially on every map task before the shuffle, so a key holding
    a large share of all rows never lands whole in one task.
    """
    keys = list(keys)
    order = list(order)
    wanted = list(columns) if columns is not None else [c for c in history.columns if c not in keys]
    payload = [c for c in dict.fromkeys(wanted + order) if c not in keys]
    best = F.max_by(F.struct(*payload), recency(*order)).alias("_newest")
    out = history.select(*keys, *payload).groupBy(*keys).agg(best).select(*keys, "_newest.*")
    return out.select(*keys, *[c for c in wanted if c not in keys])


def state_as_of(
    history: DataFrame,
    keys: Sequence[str],
    at: Column | str,
    columns: Sequence[str] | None = None,
    order: Sequence[str] = RECENCY,
) -> DataFrame:
    """The table as it stood at ``at``: only rows extracted by then count."""
    at_col = F.lit(at).cast("timestamp") if isinstance(at, str) else at
    return current_rows(history.where(F.col("_extracted_at") <= at_col), keys, columns, order)


def newest_run(history: DataFrame, order: Sequence[str] = RECENCY) -> DataFrame:
    """One row: the run id of the newest row overall (never ordered by run id)."""
    return history.agg(F.max_by("run_id", recency(*order)).alias("run_id"))


def current_snapshot(
    history: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str] | None = None,
    order: Sequence[str] = RECENCY,
) -> DataFrame:
    """Current state of a full-refresh source.

    Keys missing from the newest snapshot count as deleted.  The newest run is
    a one-row aggregate, so broadcasting it is bounded whatever the data size.
    """
    latest = F.broadcast(newest_run(history, order))
    in_latest = history.join(latest, "run_id", "left_semi")
    return current_rows(in_latest, keys, columns, order)


def scd1(
    history: DataFrame,
    keys: Sequence[str],
    attributes: Sequence[str],
    key_name: str = "dim_key",
    seen_name: str = "last_seen_at",
    order: Sequence[str] = RECENCY,
) -> DataFrame:
    """Type-1 dimension: latest attributes per key under a stable hashed key."""
    cur = current_rows(history, keys, list(attributes) + ["_extracted_at"], order)
    return cur.select(
        hash_key(*keys).alias(key_name),
        *keys,
        *attributes,
        F.col("_extracted_at").alias(seen_name),
    )


def scd2(
    history: DataFrame,
    keys: Sequence[str],
    tracked: Sequence[str],
    effective_at: str = "_extracted_at",
    order: Sequence[str] = RECENCY,
    bucket: str | None = "hour",
    keep_order: bool = False,
) -> DataFrame:
    """Insert-only type-2 versions with half-open ``[valid_from, valid_to)``.

    A row opens a version when its tracked values differ (NULL-safely) from
    the previous row of its key; A, B, A gives three versions and unchanged
    rows add none.  ``valid_to`` is the next version's ``valid_from``; the
    last version of each key, and only it, is current.

    A key may hold a large share of all rows, so no step sorts a whole key in
    one task.  Rows are split by key and by ``bucket`` (a ``date_trunc`` unit
    of the first ordering column, which orders buckets the same way as rows).
    The previous row and the next version start are found inside each
    (key, bucket); a per-(key, bucket) summary, one row per bucket, carries
    the last row and the first version start across bucket edges.  With
    ``bucket=None``, or an ordering column that is not a time, each key is
    one bucket.  ``keep_order`` adds the ordering columns of each version's
    first row, as ``merge_scd2`` needs them.
    """
    keys = list(keys)
    tracked = list(tracked)
    order_cols = [F.col(c) for c in order]
    rows = history.select(*keys, *tracked, *dict.fromkeys([effective_at, *order]))
    first_type = rows.schema[order[0]].dataType
    if bucket and isinstance(first_type, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        rows = rows.withColumn("_b", F.date_trunc(bucket, F.col(order[0])))
    else:
        rows = rows.withColumn("_b", F.lit(0))
    parts = [*keys, "_b"]
    # One struct column names a (key, bucket).  Struct equality treats NULL
    # fields as equal, as window partitions do, and the windows, aggregates
    # and joins below all use this one column, so the rows are shuffled once
    # and only the one-row-per-bucket summaries move again.
    rows = rows.withColumn("_p", F.struct(*[F.col(c) for c in parts]))
    in_bucket = Window.partitionBy("_p").orderBy(*order_cols)
    by_bucket = Window.partitionBy(*[F.col("_p")[c] for c in keys]).orderBy(F.col("_p")["_b"].asc_nulls_first())
    values = F.struct(*tracked)
    rank = F.struct(*order_cols)

    # The last row of the previous bucket, for each (key, bucket).
    flagged = rows.withColumn("_prev", F.lag(values).over(in_bucket))
    last = flagged.groupBy("_p").agg(F.max_by(values, rank).alias("_last"))
    edge = last.select("_p", F.lag("_last").over(by_bucket).alias("_edge"))
    flagged = flagged.join(edge, "_p", "left")
    previous = F.when(F.col("_prev").isNull(), F.col("_edge")).otherwise(F.col("_prev"))
    starts = flagged.where(previous.isNull() | ~previous.eqNullSafe(values)).select(
        "_p", *keys, *tracked, *order, F.col(effective_at).alias("valid_from")
    )

    # The first version start of the next bucket that has one.
    starts = starts.withColumn("_in_next", F.lead(F.struct(F.col("valid_from").alias("v"))).over(in_bucket))
    first = starts.groupBy("_p").agg(F.min_by("valid_from", rank).alias("_first"))
    # Wrapped in a struct, so a next version whose time is NULL is told apart
    # from no next version: only the last version of a key is current.
    nxt = first.select("_p", F.lead(F.struct(F.col("_first").alias("v"))).over(by_bucket).alias("_next"))
    versions = starts.join(nxt, "_p", "left")
    return versions.select(
        *keys,
        *tracked,
        "valid_from",
        F.when(F.col("_in_next").isNotNull(), F.col("_in_next.v")).otherwise(F.col("_next.v")).alias("valid_to"),
        (F.col("_in_next").isNull() & F.col("_next").isNull()).alias("is_current"),
        *([F.col(c) for c in order if c != effective_at] if keep_order else []),
    )


def merge_scd2(
    dimension: DataFrame,
    history: DataFrame,
    late: DataFrame,
    keys: Sequence[str],
    tracked: Sequence[str],
    order: Sequence[str] = RECENCY,
) -> DataFrame:
    """Splice late rows into a stored type-2 dimension.

    ``dimension`` comes from ``scd2(..., keep_order=True)`` over ``history``, with the
    first of ``order`` as effective time.  The result equals the same call over both
    tables together.  Keys without a late row keep their versions as they are.  Of the
    others only a stretch is built anew: from the version before the first late row to
    the first stored row after the last one.  So rows of ``history`` from before the
    first late row are filtered out at the scan.  Keys must not be NULL.
    """
    keys, tracked, order = list(keys), list(tracked), list(order)
    effective = order[0]
    rank = F.struct(*order)
    columns = [*keys, *tracked, *order]
    versions = dimension.withColumnRenamed("valid_from", effective).withColumn("_rank", rank)
    span = late.groupBy(*keys).agg(F.min(rank).alias("_low"), F.max(rank).alias("_high"))
    since = late.agg(F.min(effective)).first()[0]
    known = history.select(*columns)
    if since is not None:
        known = known.where(F.col(effective) >= F.lit(since))
    known = known.withColumn("_rank", rank).join(span, keys).where(F.col("_rank") > F.col("_low"))
    after = known.where(F.col("_rank") > F.col("_high")).groupBy(*keys).agg(F.min("_rank").alias("_after"))
    before = versions.join(span, keys).where(F.col("_rank") < F.col("_low")).groupBy(*keys).agg(F.max("_rank").alias("_before"))
    stretch = span.join(before, keys, "left").join(after, keys, "left").select(*keys, "_before", "_after")

    placed = versions.join(stretch.withColumn("_late", F.lit(True)), keys, "left")
    first = F.col("_rank") == F.col("_before")
    behind = F.col("_rank") > F.col("_after")
    untouched = placed.where(F.col("_late").isNull() | F.coalesce(F.col("_rank") < F.col("_before"), F.lit(False)) | F.coalesce(behind, F.lit(False)))
    inside = known.join(after, keys, "left").where(F.col("_after").isNull() | (F.col("_rank") <= F.col("_after"))).select(*columns)
    rows = placed.where(first).select(*columns).unionByName(inside).unionByName(late.select(*columns))
    anew = scd2(rows, keys, tracked, effective, order, keep_order=True)
    following = placed.where(behind).groupBy(*keys).agg(F.min(effective).alias("_following"))
    anew = anew.join(following, keys, "left").withColumns({
        "valid_to": F.when(F.col("is_current"), F.col("_following")).otherwise(F.col("valid_to")),
        "is_current": F.col("is_current") & F.col("_following").isNull(),
    })
    return untouched.withColumnRenamed(effective, "valid_from").select(*dimension.columns).unionByName(anew.select(*dimension.columns))


def refresh_incremental(
    current: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    order: Sequence[str] = RECENCY,
) -> DataFrame:
    """Merge newly loaded rows into a current-state table.

    Keys the new rows touch take the newest of their old current row and the
    new rows; untouched keys keep their row.  Equal to ``current_rows`` over
    all history, since the newest row of a key is the newest of its newest
    old row and its new rows.
    """
    keys = list(keys)
    cols = list(dict.fromkeys([*keys, *columns, *order]))
    rows = current.select(*cols).unionByName(incoming.select(*cols))
    merged = current_rows(rows, keys, [c for c in cols if c not in keys], order)
    return merged.select(*keys, *[c for c in columns if c not in keys])
