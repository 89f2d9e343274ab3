"""Stored models brought up to date from late or new loads alone.

Each job first builds its model from the rows loaded earlier, then merges the rest.
The result equals a model built from all rows at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.text import week_start
from strata.operators import gold, history
from strata.plans import github
from strata.session import job_dir, stored

#: Snapshots extracted in this month arrive after all others.
LATE_FROM, LATE_UNTIL = "2025-03-01T00:00:00Z", "2025-04-01T00:00:00Z"
VERSION_COLUMNS = ["repo_id", *github.REPO_TRACKED, "valid_from", "valid_to", "is_current"]
WEEK_KEY = ["repo_id", "week_start", "event"]


def _instant(text: str) -> Column:
    return F.lit(text).cast("timestamp")


def refreshed_repo_dim(spark: SparkSession, root: str) -> DataFrame:
    """The type-2 repository dimension after a month of late snapshots.

    ``change`` tells versions that the stored dimension already had (kept) from those
    that the late rows brought or moved (written).
    """
    rows = github.repos(spark, root)
    is_late = (F.col("_extracted_at") >= _instant(LATE_FROM)) & (F.col("_extracted_at") < _instant(LATE_UNTIL))
    early, late = rows.where(F.coalesce(~is_late, F.lit(True))), rows.where(is_late)
    dimension = stored(history.scd2(early, ["repo_id"], github.REPO_TRACKED, keep_order=True), "repo_dim")
    merged = stored(history.merge_scd2(dimension, early, late, ["repo_id"], github.REPO_TRACKED), "repo_dim_refreshed")
    # A struct equals another with the same values, NULLs too.
    known = dimension.select(F.struct(*VERSION_COLUMNS).alias("_version"), F.lit("kept").alias("_kept")).distinct()
    return merged.withColumn("_version", F.struct(*VERSION_COLUMNS)).join(known, "_version", "left").select(
        *VERSION_COLUMNS, F.coalesce("_kept", F.lit("written")).alias("change"))


def _weekly(events: DataFrame) -> DataFrame:
    measures = {"events": F.count(F.lit(1)), "issues": F.count_distinct("issue_id"), "actors": F.count_distinct("actor")}
    return gold.periodic_fact(events, ["repo_id", "event"], F.col("week_start"), "week_start", measures)


def refreshed_weekly_events(spark: SparkSession, root: str) -> DataFrame:
    """The weekly event fact after new loads, with the figures it had before.

    Only weeks with an event that was not counted yet are rewritten.
    """
    rows = github.issue_events(spark, root)
    fields = ["repo_id", "issue_id", "actor", "event", "created_at"]
    distinct = lambda df: github.distinct_events(df, *fields).withColumn("week_start", week_start("created_at"))
    path = job_dir(spark, "weekly_events")
    known = stored(distinct(rows.where(F.col("_loaded_at") < _instant(github.LOAD_CUTOFF))), "known_events")
    gold.refresh_periods(_weekly(known), path, "week_start")
    schema = "repo_id bigint, event string, events bigint, issues bigint, actors bigint, week_start date"
    before = stored(spark.read.schema(schema).parquet(path).select(*WEEK_KEY, F.col("events").alias("events_before")), "weekly_events_before")

    loaded = distinct(rows.where(F.coalesce(F.col("_loaded_at") >= _instant(github.LOAD_CUTOFF), F.lit(True))))
    fresh = stored(loaded.join(known.select("event_id"), "event_id", "left_anti"), "new_events")
    weeks = fresh.select("week_start").distinct()
    gold.refresh_periods(_weekly(known.unionByName(fresh)), path, "week_start", weeks)
    fact = spark.read.schema(schema).parquet(path).withColumn("_key", F.struct(*WEEK_KEY))
    return fact.join(before.select(F.struct(*WEEK_KEY).alias("_key"), "events_before"), "_key", "left").select(
        *WEEK_KEY, "events", "issues", "actors", F.coalesce("events_before", F.lit(0)).cast("bigint").alias("events_before"))


# -- reference SQL (DuckDB) ---------------------------------------------------

_EARLY_REPO_SCD2_SQL = github.REPO_SCD2_SQL.replace(
    "FROM raw_repos", "FROM (SELECT * FROM raw_repos WHERE NOT (_extracted_at >= TIMESTAMPTZ '2025-03-01 00:00:00+00' AND _extracted_at < TIMESTAMPTZ '2025-04-01 00:00:00+00'))")
REFRESHED_REPO_DIM_SQL = f"""
    WITH final AS ({github.REPO_SCD2_SQL}), early AS ({_EARLY_REPO_SCD2_SQL})
    SELECT f.*, CASE WHEN EXISTS (
        SELECT 1 FROM early e WHERE e.repo_id = f.repo_id AND e.full_name IS NOT DISTINCT FROM f.full_name AND e.language IS NOT DISTINCT FROM f.language
            AND e.archived IS NOT DISTINCT FROM f.archived AND e.valid_from = f.valid_from AND e.valid_to IS NOT DISTINCT FROM f.valid_to) THEN 'kept' ELSE 'written' END AS change
    FROM final f
"""

_EARLY_WEEKLY_SQL = github.WEEKLY_EVENTS_SQL.replace(
    "FROM raw_issue_events", "FROM (SELECT * FROM raw_issue_events WHERE _loaded_at < TIMESTAMPTZ '2025-04-01 00:00:00+00')")
REFRESHED_WEEKLY_EVENTS_SQL = f"""
    WITH final AS ({github.WEEKLY_EVENTS_SQL}), early AS ({_EARLY_WEEKLY_SQL})
    SELECT f.*, coalesce(e.events, 0) AS events_before
    FROM final f LEFT JOIN early e ON e.repo_id = f.repo_id AND e.week_start = f.week_start AND e.event = f.event
"""
