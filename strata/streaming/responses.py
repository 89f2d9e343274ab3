"""The time to first response of every issue, kept fresh from the event stream.

Three tables grow by what each batch changes: the first copies of events, the events of
every issue, and the responses.  They are bucketed by the keys that batches look up, so a
batch moves and writes its own rows, and stored rows are read where they lie.  Nothing is
ever dropped as too late, so the order of rows doesn't matter.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.functions.keys import recency
from strata.operators.gold import first_arrivals
from strata.sources import fs

ISSUE = ["repo_id", "issue_id"]
FIELDS = [*ISSUE, "actor", "event", "created_at"]
ARRIVAL = ["_loaded_at", "_extracted_at", "_row_id"]
RESPONSE = ["opened_at", "opened_by", "responded_at", "responded_by", "response_seconds"]

BUCKETS = 64
EVENT = "repo_id bigint, issue_id bigint, actor string, event string, created_at timestamp"
# Each table's columns and the keys that deal its rows into buckets.
TABLES = {
    "events": (f"event_id bigint, {EVENT}, _loaded_at timestamp, _extracted_at timestamp, _row_id string, "
               "was struct<repo_id: bigint, issue_id: bigint, event: string>, batch bigint", ["event_id"]),
    "issue_events": (f"event_id bigint, {EVENT}, counts boolean, batch bigint", ISSUE),
    "responses": ("repo_id bigint, issue_id bigint, opened_at timestamp, opened_by string, responded_at timestamp, "
                  "responded_by string, response_seconds bigint, batch bigint", ISSUE),
}


def first_responses(events: DataFrame) -> DataFrame:
    """Per opened issue, its first comment by anyone but the opener, from distinct events."""
    first = F.min_by(F.struct("created_at", "actor"), F.struct("created_at", "event_id"))
    opened = events.where("event = 'opened'").groupBy(*ISSUE).agg(first.alias("_opened"))
    comments = events.where("event = 'commented' AND actor IS NOT NULL").join(opened, ISSUE)
    comments = comments.where((F.col("created_at") >= F.col("_opened.created_at")) & ~F.col("actor").eqNullSafe(F.col("_opened.actor")))
    return opened.join(comments.groupBy(*ISSUE).agg(first.alias("_reply")), ISSUE, "left").select(
        *ISSUE, F.col("_opened.created_at").alias("opened_at"), F.col("_opened.actor").alias("opened_by"),
        F.col("_reply.created_at").alias("responded_at"), F.col("_reply.actor").alias("responded_by"),
        F.expr("(unix_micros(_reply.created_at) - unix_micros(_opened.created_at)) div 1000000").alias("response_seconds"))


def _table(spark: SparkSession, target: str, label: str) -> str:
    """The catalog name of a table below ``target``; a new session registers its files again."""
    columns, keys = TABLES[label]
    name = f"{label}_{hashlib.sha256(target.encode()).hexdigest()[:16]}"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet CLUSTERED BY ({', '.join(keys)}) INTO {BUCKETS} BUCKETS "
              "LOCATION :place", args={"place": f"{target}/{label}"})
    spark.catalog.refreshTable(name)
    return name


def _append(rows: DataFrame, target: str, label: str) -> DataFrame:
    """Append rows to a table below ``target`` and give the whole table."""
    spark, name = rows.sparkSession, _table(rows.sparkSession, target, label)
    rows.select(*spark.table(name).columns).repartition(BUCKETS, *TABLES[label][1]).write.insertInto(name)
    return spark.table(_table(spark, target, label))


def _newest(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The row of each key that the latest batch wrote."""
    rest = [c for c in rows.columns if c not in (*keys, "batch")]
    return rows.groupBy(*keys).agg(F.max_by(F.struct(*rest), "batch").alias("_row")).select(*keys, "_row.*")


def merge_responses(batch: DataFrame, batch_id: int, target: str) -> None:
    """Bring the tables below ``target`` up to date with one batch of event rows.

    A batch handed over again after a stop looks only at earlier batches, so it appends
    the same rows again, which changes nothing.
    """
    spark, done = batch.sparkSession, f"{target}/batches/v={batch_id:08d}"
    if fs.is_complete(spark, done):
        return
    # Stored rows are streamed past the batch's keys, so they are neither moved nor sorted.
    rows = first_arrivals(batch.select("event_id", *FIELDS, *ARRIVAL).repartition(BUCKETS, "event_id"), "event_id", ARRIVAL)
    stored = spark.table(_table(spark, target, "events")).where(F.col("batch") < batch_id)
    stored = stored.join(rows.select("event_id").hint("shuffle_hash"), "event_id", "left_semi")
    old = _newest(stored.select("event_id", F.struct(*ISSUE, "event").alias("was"), recency(*ARRIVAL).alias("_since"), "batch"), ["event_id"])
    won = rows.join(old, "event_id", "left").where(F.col("_since").isNull() | (recency(*ARRIVAL) < F.col("_since")))
    events = _append(won.withColumn("batch", F.lit(batch_id)), target, "events").where(F.col("batch") == batch_id)
    # Only openings and comments matter.  An earlier copy may have named another issue or type.
    matters = lambda event: F.coalesce(event.isin("opened", "commented"), F.lit(False))
    now = events.where(matters(F.col("event"))).withColumn("counts", F.lit(True)).drop("was", *ARRIVAL)
    left = matters(F.col("was.event")) & ((F.struct(*ISSUE) != F.struct("was.repo_id", "was.issue_id")) | ~matters(F.col("event")))
    gone = events.where(left).withColumns({c: F.col(f"was.{c}") for c in ISSUE}).withColumn("counts", F.lit(False)).drop("was", *ARRIVAL)
    changes = now.unionByName(gone)
    known = _append(changes, target, "issue_events").where(F.col("batch") <= batch_id)
    touched = known.where(F.col("batch") == batch_id).select(*ISSUE).distinct()
    # Openings, comments and the issues themselves all come from these rows, so they are looked up once.
    known = _newest(known.join(touched.hint("shuffle_hash"), ISSUE, "left_semi"), [*ISSUE, "event_id"]).persist()
    try:
        fresh = known.select(*ISSUE).distinct().join(first_responses(known.where("counts")), ISSUE, "left")
        _append(fresh.withColumn("batch", F.lit(batch_id)), target, "responses")
    finally:
        known.unpersist()
    fs.mark_complete(spark, done)


def stream_responses(stream_df: DataFrame, target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the responses below ``target`` fresh from a stream of issue events."""
    writer = stream_df.writeStream.foreachBatch(lambda batch, number: merge_responses(batch, number, target))
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_responses(spark: SparkSession, target: str) -> DataFrame:
    """The newest responses; issues whose opening is not known yet are left out."""
    done = [int(d.removeprefix("v=")) for d in fs.list_dirs(spark, f"{target}/batches") if fs.is_complete(spark, f"{target}/batches/{d}")]
    rows = spark.table(_table(spark, target, "responses")).where(F.col("batch") <= max(done, default=-1))
    return _newest(rows, ISSUE).where("opened_at IS NOT NULL").select(*ISSUE, *RESPONSE)


# -- reference SQL (DuckDB) ---------------------------------------------------

FIRST_RESPONSES_SQL = """
    WITH e AS (
        SELECT * FROM raw_issue_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY _loaded_at, _extracted_at, _row_id) = 1
    ), o AS (
        SELECT * FROM e WHERE event = 'opened' QUALIFY row_number() OVER (PARTITION BY repo_id, issue_id ORDER BY created_at, event_id) = 1
    ), r AS (
        SELECT e.* FROM e JOIN o ON e.repo_id = o.repo_id AND e.issue_id = o.issue_id AND e.created_at >= o.created_at
        WHERE e.event = 'commented' AND e.actor IS NOT NULL AND e.actor IS DISTINCT FROM o.actor
        QUALIFY row_number() OVER (PARTITION BY e.repo_id, e.issue_id ORDER BY e.created_at, e.event_id) = 1
    )
    SELECT o.repo_id, o.issue_id, o.created_at AS opened_at, o.actor AS opened_by, r.created_at AS responded_at, r.actor AS responded_by,
           CAST((epoch_us(r.created_at) - epoch_us(o.created_at)) // 1000000 AS BIGINT) AS response_seconds
    FROM o LEFT JOIN r ON o.repo_id = r.repo_id AND o.issue_id = r.issue_id
"""
