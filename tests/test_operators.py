"""Operators on hand-made rows with NULLs, ties and repeats, plus the laws
the history and incremental rules must keep."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from strata.functions import hash_key, parse_iso_instant, parse_whole_number, row_key, week_start
from strata.operators import catalog, history
from strata.plans import github

T0 = datetime(2025, 1, 1)


def test_current_rows_order_and_ties(spark):
    # Made-up versions: a replay with an old extraction time and a later load.
    rows = [
        (1, "a", datetime(2025, 1, 2), datetime(2025, 1, 2), "new"),
        (1, "b", datetime(2025, 1, 1), datetime(2025, 6, 1), "replayed old"),
        (2, "c", T0, T0, "x"),
        (2, "d", T0, T0, "y"),
    ]
    df = spark.createDataFrame(rows, "id bigint, _row_id string, _extracted_at timestamp, _loaded_at timestamp, v string")
    got = {r.id: r.v for r in history.current_rows(df, ["id"], ["v"]).collect()}
    assert got == {1: "new", 2: "y"}


def test_scd2_versions_and_laws(spark, small):
    # Made-up history: A, A, B, A with a NULL attribute, then NULL again.
    rows = [(1, "A", T0.replace(day=d), f"r{d}") for d in (1, 2)] + [(1, "B", T0.replace(day=3), "r3"), (1, "A", T0.replace(day=4), "r4"),
            (1, None, T0.replace(day=5), "r5"), (1, None, T0.replace(day=6), "r6")]
    df = spark.createDataFrame(rows, "k bigint, a string, _extracted_at timestamp, _row_id string").withColumn("_loaded_at", F.col("_extracted_at"))
    v = sorted(history.scd2(df, ["k"], ["a"]).collect(), key=lambda r: r.valid_from)
    assert [r.a for r in v] == ["A", "B", "A", None]
    assert [r.is_current for r in v] == [False, False, False, True]
    assert all(v[i].valid_to == v[i + 1].valid_from for i in range(len(v) - 1))
    dim = github.repo_dim_scd2(spark, small)
    assert dim.groupBy("repo_id").agg(F.count_if("is_current").alias("c")).where("c != 1").count() == 0
    w = dim.alias("a").join(dim.alias("b"), (F.col("a.repo_id") == F.col("b.repo_id")) & (F.col("a.valid_from") < F.col("b.valid_from"))
                            & (F.col("b.valid_from") < F.coalesce(F.col("a.valid_to"), F.lit(datetime(9999, 1, 1)))))
    assert w.count() == 0


@pytest.mark.parametrize("cutoff", ["2025-02-01", "2025-04-01", "2025-06-15"])
def test_incremental_refresh_equals_full_rebuild(spark, small, cutoff):
    raw = github.issues(spark, small)
    cols = ["_row_id", "run_id", "_extracted_at", "_loaded_at", "state"]
    at = F.lit(cutoff).cast("timestamp")
    old = history.current_rows(raw.where(F.col("_loaded_at") < at), ["id"], cols)
    merged = history.refresh_incremental(old, raw.where(F.col("_loaded_at") >= at), ["id"], cols)
    full = history.current_rows(raw, ["id"], cols)
    assert sorted(merged.collect()) == sorted(full.collect())


def test_event_appends_run_by_run_equal_all_at_once(spark, small, scratch):
    ev = github.issue_events(spark, small)
    at_once = github.append_issue_events(spark, ev, f"{scratch}/a")
    order = [r.run_id for r in ev.groupBy("run_id").agg(F.max("_loaded_at").alias("l")).orderBy("l").collect()]
    step = max(1, len(order) // 4)
    for i in range(0, len(order), step):
        out = github.append_issue_events(spark, ev.where(F.col("run_id").isin(order[i:i + step])), f"{scratch}/b")
    assert sorted(out.collect()) == sorted(at_once.collect())
    again = github.append_issue_events(spark, ev, f"{scratch}/b")
    assert again.count() == at_once.count()


def test_keys(spark):
    df = spark.createDataFrame([("a", None), (None, "a"), ("a|", "b"), ("a", "|b"), ("x", "y")], "p string, q string")
    keys = [r.k for r in df.select(hash_key("p", "q").alias("k")).collect()]
    assert len(set(keys)) == 5 and all(len(k) == 64 for k in keys)
    rk = [r.k for r in df.select(row_key("p", "q").alias("k")).collect()]
    assert rk[0] is None and rk[1] is None and rk[4] == "x|y"


def test_parsers(spark):
    # Made-up loose values as Bronze holds them.
    vals = ["2025-06-07T00:31:23Z", "2025-05-24T03:29:06+02:00", "2025-05-24T03:29:06.5-01:00", "2025/05/24 03:29", "junk", "", None]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    got = [r.t for r in df.select(parse_iso_instant("s").alias("t")).collect()]
    assert got[:3] == [datetime(2025, 6, 7, 0, 31, 23), datetime(2025, 5, 24, 1, 29, 6), datetime(2025, 5, 24, 4, 29, 6, 500000)]
    assert got[3:] == [None] * 4
    nums = spark.createDataFrame([(v,) for v in [" 12 ", "-3", "+4", "12.0", "n/a", "", None, "99999999999999999999"]], "s string")
    assert [r.n for r in nums.select(parse_whole_number("s").alias("n")).collect()] == [12, -3, 4, None, None, None, None, None]
    d = spark.createDataFrame([(datetime(2025, 1, 5, 23, 0),), (datetime(2025, 1, 6, 0, 0),)], "t timestamp")
    assert [r.w.isoformat() for r in d.select(week_start("t").alias("w")).collect()] == ["2024-12-30", "2025-01-06"]


def test_latest_version_rules(spark):
    # Made-up listing covering padded, unpadded, unusable and tied names.
    rows = [
        ("t.a", "s3://b/t/a/metadata/00009-x.metadata.json"), ("t.a", "b/t/a/metadata/10-y.metadata.json"),
        ("t.b", "s3://b/t/b/metadata/v3.metadata.json"), ("t.b", "s3://b/t/b/metadata/snap-1.avro"),
        ("t.c", "s3://b/t/c/metadata/00002-z.metadata.json"), ("t.c", "s3://b/t/c/metadata/2-a.metadata.json"),
    ]
    df = spark.createDataFrame(rows, "table_name string, path string")
    got = {r.table_name: (r.version, r.location) for r in catalog.latest_version(df).collect()}
    assert got == {"t.a": (10, "s3://b/t/a/metadata/10-y.metadata.json"), "t.c": (2, "s3://b/t/c/metadata/00002-z.metadata.json")}


def test_reregister_is_idempotent(spark, small):
    from strata.plans import lake

    files, cat = lake.listing(spark, small), lake.registrations(spark, small)
    new_cat, actions = catalog.reregister(files, cat, datetime(2025, 7, 1))
    _, again = catalog.reregister(files, new_cat, datetime(2025, 7, 2))
    assert {r.action for r in again.collect()} == {"none"}
    assert actions.count() == again.count()


def test_times_with_long_fractions_and_terms_with_marks(spark):
    from strata.functions.text import parse_iso_instant
    from strata.operators.retrieval import terms

    row = spark.createDataFrame([("2025-01-01T00:00:00.1234567Z", "İstanbul, Café 42")], "t string, w string").select(
        F.unix_micros(parse_iso_instant("t")).alias("t"), terms(F.col("w")).alias("w")).first()
    assert row.t % 1_000_000 == 123456 and row.w == ["İstanbul".lower(), "café", "42"]
