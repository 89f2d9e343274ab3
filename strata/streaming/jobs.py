"""Streaming landing and current-state maintenance with ``foreachBatch``.

``foreachBatch`` is at-least-once: after a restart Spark may hand a batch
over again.  Both jobs derive everything they write from the batch id and
skip work that is already complete, which makes the replay harmless.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.functions.keys import RECENCY
from strata.operators import history
from strata.sources import archive, bronze, fs


def landing_run_id(stream_name: str, batch_id: int) -> str:
    """Run id of one micro-batch: the stream's name and the batch number."""
    return f"{stream_name}-{batch_id:08d}"


def land_batch(
    batch: DataFrame,
    batch_id: int,
    stream_name: str,
    archive_root: str,
    bronze_path: str,
    source: str,
    endpoint: str,
) -> None:
    """Land one micro-batch: archive first, then a Bronze partition.

    Both folders count only with their completion marker: one that a stopped
    attempt left half-written is written again whole, a complete one is kept.
    The archive folder lies below the date of landing, like any other run's.
    """
    spark = batch.sparkSession
    run = landing_run_id(stream_name, batch_id)
    partition = bronze.stored_dir(spark, bronze_path, run, "landing_run_id")
    if fs.is_complete(spark, partition):
        return
    rows = batch.withColumn("landing_run_id", F.lit(run)).withColumn("_landed_at", F.current_timestamp())
    rows = rows.persist()
    try:
        base = archive.endpoint_dir(archive_root, source, endpoint)
        today = datetime.now(timezone.utc).date()
        folder = archive.run_dirs(spark, base).get(run) or bronze.partition_dir(f"{base}/dt={today}", run)
        if not fs.is_complete(spark, folder):
            rows.select(F.to_json(F.struct(*rows.columns), archive.JSON_OPTIONS).alias("value")).write.mode(
                "overwrite"
            ).option("compression", "gzip").text(folder)
            fs.mark_complete(spark, folder)
        rows.drop("landing_run_id").write.mode("overwrite").parquet(partition)
        fs.mark_complete(spark, partition)
    finally:
        rows.unpersist()


def stream_ingest(
    stream_df: DataFrame,
    archive_root: str,
    bronze_path: str,
    checkpoint: str,
    stream_name: str,
    source: str,
    endpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Land a stream in the archive and Bronze, one run per micro-batch."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        land_batch(batch, batch_id, stream_name, archive_root, bronze_path, source, endpoint)

    writer = stream_df.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# Hash buckets of a new streamed current-state table.  A batch rewrites only the
# buckets its keys fall in.  Once the buckets it wrote exceed BUCKET_BYTES on
# average, the next batch deals the table into more.
BUCKETS = 32
BUCKET_BYTES = 256 << 20


def _versions(spark: SparkSession, target: str) -> list[int]:
    return sorted(
        int(d[len("v="):]) for d in fs.list_dirs(spark, target)
        if d.startswith("v=") and fs.is_complete(spark, f"{target}/{d}")
    )


def _bucket_of(keys: Sequence[str], buckets: int):
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")


MANIFEST = "buckets.json"


def _manifest(spark: SparkSession, target: str, version: int) -> tuple[int, int, dict[int, int]]:
    """The bucket count, the count that suits the next version, and bucket ->
    version folder holding it, as of ``version`` (one entry per bucket)."""
    stored = json.loads(fs.read_small_text(spark, f"{target}/v={version:08d}/{MANIFEST}"))
    return stored["count"], stored.get("next_count", stored["count"]), {int(b): int(v) for b, v in stored["versions"].items()}


def _bucket_paths(target: str, manifest: dict[int, int], only=None) -> list[str]:
    return [
        f"{target}/data/v={v:08d}/_bucket={b}" for b, v in sorted(manifest.items()) if only is None or b in only
    ]


def current_version(
    spark: SparkSession, target: str, most: int | None = None, touching: DataFrame | None = None
) -> DataFrame | None:
    """The newest complete version of a current-state table, if any.

    ``most`` is the highest version number to take.  With ``touching``, a table of the
    columns that buckets are dealt by, only the buckets of its rows are read.
    """
    done = [v for v in _versions(spark, target) if most is None or v <= most]
    if not done:
        return None
    count, _, manifest = _manifest(spark, target, done[-1])
    only = None if touching is None else {r[0] for r in touching.select(_bucket_of(touching.columns, count)).distinct().collect()}
    paths = _bucket_paths(target, manifest, only)
    return spark.read.parquet(*paths) if paths else None


def merge_batch(
    batch: DataFrame,
    batch_id: int,
    target: str,
    keys: Sequence[str],
    columns: Sequence[str],
    order: Sequence[str],
    buckets: int | None = None,
    bucket_by: Sequence[str] | None = None,
    pick: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Write version ``batch_id`` of the current table from the previous
    version and this batch; a version already complete is left alone.

    Rows sit in hash buckets of their key.  Only the buckets that this
    batch's keys fall in are merged and written, under ``data/v=<batch>``;
    the others stay where an earlier version wrote them.  ``v=<batch>`` is a
    manifest naming each bucket's folder, written last, so a version is
    complete only once all its buckets are.  A batch handed over again
    rewrites the same folders from the same inputs.  The manifest also keeps the
    bucket count: the first batch with another count rewrites every bucket.
    Without a given count, the table starts with ``BUCKETS`` and gets more as it grows.
    ``bucket_by`` names the keys that deal rows into buckets (all by default), and
    ``pick`` replaces the rule that the newest row of a key stays.
    """
    spark = batch.sparkSession
    folder = f"{target}/v={batch_id:08d}"
    if fs.is_complete(spark, folder):
        return
    done = [v for v in _versions(spark, target) if v < batch_id]
    count, suited, manifest = _manifest(spark, target, done[-1]) if done else (None, BUCKETS, {})
    buckets = buckets or suited
    cols = list(dict.fromkeys([c for c in columns if c not in keys] + list(order)))
    bucket = _bucket_of(bucket_by or keys, buckets)
    pick = pick or (lambda rows: history.current_rows(rows, keys, cols, order))
    batch = batch.select(*keys, *cols).persist()
    try:
        touched = {r[0] for r in batch.select(bucket).distinct().collect()}
        if touched:
            earlier = _bucket_paths(target, manifest, touched if count == buckets else None)
            manifest = manifest if count == buckets else {}
            _write_version(spark, batch, batch_id, target, bucket, buckets, pick, earlier, manifest)
    finally:
        batch.unpersist()


def _write_version(spark, batch, batch_id, target, bucket, buckets, pick, earlier, manifest) -> None:
    folder = f"{target}/v={batch_id:08d}"
    if earlier:
        # The stored schema is the batch's; giving it skips reading footers to infer it.
        batch = spark.read.schema(batch.schema).parquet(*earlier).unionByName(batch)
    merged = pick(batch)
    data = f"{target}/data/v={batch_id:08d}"
    # Rebalanced on the bucket: adaptive execution splits a large bucket over
    # several tasks and packs small ones together, so files stay near the
    # advisory size.
    out = merged.withColumn("_bucket", bucket).hint("rebalance", "_bucket")
    out.write.mode("overwrite").partitionBy("_bucket").parquet(data)
    written = [d for d in fs.list_dirs(spark, data) if d.startswith("_bucket=")]
    manifest.update({int(d.removeprefix("_bucket=")): batch_id for d in written})
    mean = fs.size(spark, data) // max(1, len(written))
    state = {"count": buckets, "next_count": buckets << (mean // BUCKET_BYTES).bit_length(), "versions": dict(sorted(manifest.items()))}
    fs.write_small_text(spark, f"{folder}/{MANIFEST}", json.dumps(state))
    fs.mark_complete(spark, folder)


def stream_current(
    stream_df: DataFrame,
    target: str,
    keys: Sequence[str],
    columns: Sequence[str],
    checkpoint: str,
    order: Sequence[str] = RECENCY,
    available_now: bool = True,
    buckets: int | None = None,
) -> StreamingQuery:
    """Keep a current-state table fresh from a Bronze stream.

    Each micro-batch writes a new version of the buckets it touches (no
    MERGE on Parquet), so the work of a batch follows its size, not the
    table's; late rows
    compete on recency like any other, so an older extraction never replaces
    a newer one.  Readers take the newest complete version.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        merge_batch(batch, batch_id, target, keys, columns, order, buckets)

    writer = stream_df.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


