"""Streaming jobs equal their batch versions across a restart."""

from pyspark.sql import functions as F
from strata.streaming import current_version


def _feed(df, folder, runs):
    for run in runs:
        df.where(F.col("run_id") == run).coalesce(1).write.mode("append").parquet(folder)


def test_merge_batch_rewrites_only_touched_buckets(spark, scratch):
    import os
    from datetime import datetime, timedelta

    from strata.operators import history
    from strata.streaming.jobs import merge_batch

    t0 = datetime(2024, 1, 1)
    schema = "id bigint, state string, _extracted_at timestamp, _loaded_at timestamp, _row_id string"
    first = [(i, "open", t0, t0, f"a{i}") for i in range(40)]
    # A newer row for key 7, and a late row for key 8 that must lose.
    second = [(7, "closed", t0 + timedelta(days=1), t0, "b7"), (8, "closed", t0 - timedelta(days=1), t0, "b8")]
    target = f"{scratch}/current"
    cols = ["id", "state"]
    order = ["_extracted_at", "_loaded_at", "_row_id"]
    merge_batch(spark.createDataFrame(first, schema), 0, target, ["id"], cols, order, buckets=16)
    batch = spark.createDataFrame(second, schema)
    merge_batch(batch, 1, target, ["id"], cols, order, buckets=16)
    # Handed over again after a restart: nothing changes.
    merge_batch(batch, 1, target, ["id"], cols, order, buckets=16)
    touched = [d for d in os.listdir(f"{target}/data/v=00000001") if d.startswith("_bucket=")]
    assert 1 <= len(touched) <= 2
    got = sorted(tuple(r) for r in current_version(spark, target).select(*cols).collect())
    every = spark.createDataFrame(first + second, schema)
    want = sorted(tuple(r) for r in history.current_rows(every, ["id"], ["state", *order], order).select(*cols).collect())
    assert got == want
    assert (7, "closed") in got and (8, "open") in got


def test_another_bucket_count_keeps_every_row(spark, scratch):
    from datetime import datetime

    from strata.streaming.jobs import merge_batch

    t0, order = datetime(2024, 1, 1), ["_extracted_at", "_loaded_at", "_row_id"]
    rows = lambda ids: spark.createDataFrame([(i, t0, t0, f"r{i}") for i in ids], "id bigint, _extracted_at timestamp, _loaded_at timestamp, _row_id string")
    for batch, (ids, buckets) in enumerate([(range(100), 4), ([3, 100, 101], 8), ([102], 8), ([103], 2)]):
        merge_batch(rows(ids), batch, f"{scratch}/current", ["id"], ["id"], order, buckets)
    assert sorted(r.id for r in current_version(spark, f"{scratch}/current").collect()) == list(range(104))


def test_a_growing_table_gets_more_buckets(spark, scratch, monkeypatch):
    from datetime import datetime

    from strata.streaming import jobs

    monkeypatch.setattr(jobs, "BUCKET_BYTES", 700)
    t0, order = datetime(2024, 1, 1), ["_extracted_at", "_loaded_at", "_row_id"]
    rows = lambda ids: spark.createDataFrame([(i, t0, t0, f"r{i}") for i in ids], "id bigint, _extracted_at timestamp, _loaded_at timestamp, _row_id string")
    for batch, ids in enumerate([range(100), [3, 100], [101]]):
        jobs.merge_batch(rows(ids), batch, f"{scratch}/current", ["id"], ["id"], order)
    counts = [jobs._manifest(spark, f"{scratch}/current", version)[0] for version in range(3)]
    assert counts[0] == jobs.BUCKETS < counts[1] <= counts[2]
    assert sorted(r.id for r in current_version(spark, f"{scratch}/current").collect()) == list(range(102))


def test_a_batch_writes_only_its_own_events_and_goes_on_in_a_new_catalog(spark, scratch):
    from datetime import datetime, timedelta

    from strata.streaming.responses import TABLES, _table, current_responses, merge_responses

    t0 = datetime(2024, 1, 1)
    kind = ("event_id long, repo_id long, issue_id long, actor string, event string, created_at timestamp, "
            "_loaded_at timestamp, _extracted_at timestamp, _row_id string")
    opened = [(n, 1, n, "a", "opened", t0, t0, t0, f"o{n}") for n in range(300)]
    replies = [(300 + n, 1, n, "b", "commented", t0 + timedelta(seconds=n), t0, t0, f"c{n}") for n in range(100)]
    merge_responses(spark.createDataFrame(opened, kind), 0, scratch)
    for label in TABLES:
        spark.sql(f"DROP TABLE {_table(spark, scratch, label)}")  # as in a new session; the files stay
    merge_responses(spark.createDataFrame(replies, kind), 1, scratch)
    rows = lambda label: spark.read.option("recursiveFileLookup", "true").parquet(f"{scratch}/{label}").count()
    assert (rows("events"), rows("issue_events"), rows("responses")) == (400, 400, 400)
    got = {r.issue_id: r.response_seconds for r in current_responses(spark, scratch).collect()}
    assert got == {n: n if n < 100 else None for n in range(300)}


def test_a_batch_looks_up_the_events_of_its_issues_once(spark, scratch, monkeypatch):
    from datetime import datetime, timedelta

    from strata.streaming import responses

    read, append = {}, responses._append

    def seen(rows, target, label):
        leaves = rows._jdf.queryExecution().sparkPlan().collectLeaves()
        read[label] = [leaves.apply(i).nodeName() for i in range(leaves.size())]
        return append(rows, target, label)

    monkeypatch.setattr(responses, "_append", seen)
    t0 = datetime(2024, 1, 1)
    kind = ("event_id long, repo_id long, issue_id long, actor string, event string, created_at timestamp, "
            "_loaded_at timestamp, _extracted_at timestamp, _row_id string")
    # Made-up events; one issue has no number.
    rows = [(1, 1, 1, "a", "opened", t0, t0, t0, "r1"), (2, 1, 1, "b", "commented", t0 + timedelta(seconds=9), t0, t0, "r2"), (3, 1, None, "a", "opened", t0, t0, t0, "r3")]
    responses.merge_responses(spark.createDataFrame(rows, kind), 0, scratch)
    assert read["responses"] and not any("parquet" in name for name in read["responses"])
    assert [(r.issue_id, r.response_seconds) for r in responses.current_responses(spark, scratch).collect()] == [(1, 9)]
