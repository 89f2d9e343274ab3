"""Issue, issue-event and repository models of the code-hosting source.

Inputs are the append-only Bronze tables ``raw_issues``, ``raw_issue_events``
and ``raw_repos`` under ``root``.  Every job takes ``(spark, root)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.keys import hash_key, row_key
from strata.functions.text import canonical_state, normalize_code, parse_iso_instant, utc_date, week_start, words
from strata.operators import gold, history, incremental, quality, staging
from strata.session import job_dir, read_table
from strata.sources import bronze

CURRENT_ISSUE_COLUMNS = ["id", "_row_id", "run_id", "_extracted_at", "updated_at", "state", "title"]
REPO_TRACKED = ["full_name", "language", "archived"]
ISSUE_PAYLOAD = [
    "id", "repo_id", "repo", "number", "title", "state", "author", "user_login", "labels",
    "reactions", "comments", "created_at", "updated_at", "closed_at", "body", "milestone",
]
# Incremental examples split the history at this load time.
LOAD_CUTOFF = "2025-04-01T00:00:00Z"
AS_OF = "2025-03-15T00:00:00Z"
STALE_BEFORE = "2025-05-01T00:00:00Z"


def issues(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "raw_issues")


def issue_events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "raw_issue_events")


def repos(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "raw_repos")


def _ts(text: str):
    return F.lit(text).cast("timestamp")


def current_issues(raw: DataFrame, columns=CURRENT_ISSUE_COLUMNS) -> DataFrame:
    """Newest version of each issue by extraction, load and row id."""
    return history.current_rows(raw, ["id"], columns)


def distinct_events(events: DataFrame, *fields: str) -> DataFrame:
    """One row per event id with the given fields, from its first-arrived copy
    (copies are equal in their event fields, so any copy would do; this one is
    deterministic)."""
    first = F.min_by(F.struct(*fields), F.struct("_loaded_at", "_extracted_at", "_row_id"))
    return events.groupBy("event_id").agg(first.alias("e")).select("event_id", "e.*")


def current_repo_names(raw_repos: DataFrame) -> DataFrame:
    return history.current_rows(raw_repos, ["repo_id"], ["full_name"])


# -- staging ---------------------------------------------------------------

def staged_issues(spark: SparkSession, root: str) -> DataFrame:
    """Typed, renamed staging table of issues; every Bronze row stays."""
    return staging.stage_issues(issues(spark, root))


def open_issues_in_main_repo(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose state is exactly ``open`` in repository 1000; rows where the
    predicate is unknown are dropped."""
    pred = (F.col("state") == "open") & (F.col("repo_id") == 1000)
    return staging.filter_rows(issues(spark, root), pred).select("_row_id", "id", "run_id", "state")


def typed_issue_columns(spark: SparkSession, root: str) -> DataFrame:
    """Loose text columns cast to their declared types, NULL when they do not convert."""
    raw = issues(spark, root).withColumnRenamed("comments", "comment_count")
    return staging.bind_types(raw, {"comment_count": "bigint", "created_at": "instant", "closed_at": "instant"})


def issues_with_required_values(spark: SparkSession, root: str) -> DataFrame:
    """Rows with an update time and a non-blank title; body and milestone defaulted."""
    out = staging.handle_nulls(
        issues(spark, root),
        required=["updated_at", "title"],
        defaults={"body": "", "milestone": "none"},
        blank_is_missing=["title"],
    )
    return out.select("_row_id", "id", "title", "body", "milestone", "updated_at")


EVENT_PAYLOAD_SCHEMA = (
    "label struct<name string, color string>, comment_id bigint, body_length bigint, "
    "commit_id string, rename struct<`from` string, `to` string>"
)


def flat_event_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Event JSON payloads as flat ``parent__child`` columns."""
    return staging.flatten_json(issue_events(spark, root), "payload", EVENT_PAYLOAD_SCHEMA, keep=["_row_id", "event_id"])


def issue_label_children(spark: SparkSession, root: str) -> DataFrame:
    """Label lists split into a child table keyed by parent row and position."""
    return staging.normalize_nested(issues(spark, root), "labels").select("_parent_id", "_list_idx", "name", "color")


def issues_with_labels(spark: SparkSession, root: str) -> DataFrame:
    """Label children joined back onto every parent row (left join)."""
    raw = issues(spark, root)
    children = staging.normalize_nested(raw, "labels")
    joined = staging.join_children(raw.select("_row_id", "id"), children)
    return joined.select("_row_id", "id", "_list_idx", F.col("name").alias("label_name"), F.col("color").alias("label_color"))


def issue_author_logins(spark: SparkSession, root: str) -> DataFrame:
    """The renamed author field presented as one column."""
    raw = issues(spark, root)
    return raw.select("_row_id", staging.map_renamed(raw, "user_login", "author", "author_login"))


def standardized_issue_codes(spark: SparkSession, root: str) -> DataFrame:
    """Canonical issue states and repository names."""
    out = staging.standardize(issues(spark, root), {"state_std": canonical_state("state"), "repo_std": normalize_code("repo")})
    return out.select("_row_id", "state_std", "repo_std")


def issue_row_keys(spark: SparkSession, root: str) -> DataFrame:
    return issues(spark, root).select("_row_id", row_key("id", "run_id").alias("row_key"))


def issue_version_keys(spark: SparkSession, root: str) -> DataFrame:
    """Hashed surrogate key of (id, updated_at, state); times as epoch micros."""
    key = hash_key(F.col("id"), F.unix_micros("updated_at"), F.col("state"))
    return issues(spark, root).select("_row_id", key.alias("version_key"))


def deduplicated_issue_payloads(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct payload with the lineage of its earliest copy.

    Payload columns include an array of structs and a struct, which Spark
    groups by value with NULLs equal.
    """
    out = staging.dedupe(issues(spark, root), ISSUE_PAYLOAD, ["_row_id", "run_id", "_extracted_at"])
    return out.select("_row_id", "run_id", "_extracted_at", "id", "updated_at")


# -- history ---------------------------------------------------------------

def current_issues_job(spark: SparkSession, root: str) -> DataFrame:
    """Newest extracted version of each issue, materialised as a table."""
    path = job_dir(spark, "issues_current")
    current_issues(issues(spark, root)).write.parquet(path)
    return spark.read.parquet(path)


def incremental_current_issues(spark: SparkSession, root: str) -> DataFrame:
    """Current issues refreshed from runs loaded since the cutoff alone.

    Version 1 is built from rows loaded before the cutoff and written.  The
    refresh reads only that table and the new runs, writes version 2 and
    points the ``issues_current`` view at it; untouched ids keep their row.
    The stored table keeps ``_loaded_at`` so recency stays exact.  The result
    equals a full rebuild.
    """
    raw = issues(spark, root)
    cutoff = _ts(LOAD_CUTOFF)
    stored_cols = CURRENT_ISSUE_COLUMNS + ["_loaded_at"]
    base = job_dir(spark, "issues_current_versions")
    current_issues(raw.where(F.col("_loaded_at") < cutoff), stored_cols).write.parquet(f"{base}/v=1")
    previous = spark.read.parquet(f"{base}/v=1")
    incoming = raw.where(F.col("_loaded_at") >= cutoff)
    merged = history.refresh_incremental(previous, incoming, ["id"], [c for c in stored_cols if c != "id"])
    merged.write.parquet(f"{base}/v=2")
    spark.sql(f"CREATE OR REPLACE VIEW issues_current AS SELECT * FROM parquet.`{base}/v=2`")
    return spark.table("issues_current").select(*CURRENT_ISSUE_COLUMNS)


def issues_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Issues as they stood at a past moment."""
    cols = ["_row_id", "run_id", "_extracted_at", "updated_at", "state"]
    return history.state_as_of(issues(spark, root), ["id"], _ts(AS_OF), cols).select("id", *cols)


def repo_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Repositories in the newest full-refresh snapshot; absent ones are deleted."""
    cols = ["full_name", "stars", "language", "archived", "_extracted_at"]
    return history.current_snapshot(repos(spark, root), ["repo_id"], cols)


def repo_dim_scd1(spark: SparkSession, root: str) -> DataFrame:
    """Type-1 repository dimension under a hashed key of repo_id."""
    return history.scd1(
        repos(spark, root), ["repo_id"], ["full_name", "owner", "language", "stars", "archived"], key_name="repo_key"
    )


def repo_dim_scd2(spark: SparkSession, root: str) -> DataFrame:
    """Insert-only type-2 repository dimension from weekly snapshots."""
    return history.scd2(repos(spark, root), ["repo_id"], REPO_TRACKED)


def issue_state_history(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 history of each issue's standardised state and title."""
    raw = issues(spark, root).withColumn("state_std", normalize_code("state"))
    return history.scd2(raw, ["id"], ["state_std", "title"])


def replay_current_issues(spark: SparkSession, root: str) -> DataFrame:
    """Current issues after the earliest run is replayed as a new load.

    The replayed rows keep their extraction time and get a later load time
    and new row ids; since recency looks at extraction first, the replay
    cannot undo anything newer.
    """
    from strata.plans.loads import replay_run

    raw = issues(spark, root)
    first_run = raw.agg(F.min_by("run_id", F.struct("_extracted_at", "_loaded_at", "_row_id")).alias("r")).first()["r"]
    replayed = replay_run(raw, first_run, "replay-check", "2025-12-31T00:00:00Z")
    cols = ["updated_at", "state", "title"]
    return history.current_rows(raw.unionByName(replayed), ["id"], cols)


# -- gold ------------------------------------------------------------------

def events_with_repo_version(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct event with the repository version valid at its time."""
    dim = history.scd2(repos(spark, root), ["repo_id"], REPO_TRACKED).drop("is_current")
    ev = distinct_events(issue_events(spark, root), "repo_id", "created_at")
    joined = gold.join_as_of(ev, dim, ["repo_id"], "created_at")
    return joined.select("event_id", "repo_id", "created_at", *REPO_TRACKED, "valid_from")


def issue_event_fact(spark: SparkSession, root: str) -> DataFrame:
    """One row per event keyed to current issues and the current repository snapshot."""
    ev = distinct_events(issue_events(spark, root), "issue_id", "repo_id", "event", "label", "created_at")
    issue_ids = issues(spark, root).select("id")
    snapshot = history.current_snapshot(repos(spark, root), ["repo_id"], [])
    return gold.build_fact(
        ev,
        ["event_id"],
        [(issue_ids, "issue_id", "id", "issue_key"), (snapshot, "repo_id", "repo_id", "repo_key")],
        {
            "event": F.col("event"),
            "label": F.col("label"),
            "is_comment": F.col("event") == "commented",
            "created_at": F.col("created_at"),
        },
    ).select("event_id", "issue_key", "repo_key", "event", "label", "is_comment", "created_at")


def issue_triage(spark: SparkSession, root: str) -> DataFrame:
    """One team's triage attributes beside current issues."""
    cur = current_issues(issues(spark, root), ["state"]).select("id", normalize_code("state").alias("state_std"))
    ev = distinct_events(issue_events(spark, root), "issue_id", "event", "created_at")
    sat = ev.groupBy(F.col("issue_id").alias("id")).agg(
        F.count_if(F.col("event") == "labeled").alias("label_events"),
        F.max("created_at").alias("last_event_at"),
    )
    state = F.col("state_std")
    last = F.col("last_event_at")
    triage = (
        F.when((state == "open") & (last.isNull() | (last < _ts(STALE_BEFORE))), F.lit("stale"))
        .when(state == "open", F.lit("active"))
        .when(state == "closed", F.lit("done"))
    )
    out = gold.enrich_domain(cur, sat, ["id"], defaults={"label_events": 0}, rules={"triage": triage})
    return out.select("id", "state_std", F.col("label_events").cast("bigint").alias("label_events"), "last_event_at", "triage")


def labels_per_repo(spark: SparkSession, root: str) -> DataFrame:
    """Label assignments of current issues regrained to one row per repository and label."""
    cur = current_issues(issues(spark, root), ["repo_id", "state", "labels"])
    exploded = cur.select(
        "id", "repo_id", normalize_code("state").alias("state_std"), F.explode("labels.name").alias("label_name")
    )
    return gold.regrain(
        exploded,
        ["repo_id", "label_name"],
        {
            "issues": F.count_distinct("id"),
            "open_issues": F.count_distinct(F.when(F.col("state_std") == "open", F.col("id"))),
        },
    )


def weekly_events(spark: SparkSession, root: str) -> DataFrame:
    """Distinct events rolled up per repository, UTC week and event type."""
    ev = distinct_events(issue_events(spark, root), "repo_id", "issue_id", "actor", "event", "created_at")
    return gold.periodic_fact(
        ev,
        ["repo_id", "event"],
        week_start("created_at"),
        "week_start",
        {"events": F.count(F.lit(1)), "issues": F.count_distinct("issue_id"), "actors": F.count_distinct("actor")},
    ).select("repo_id", "week_start", "event", "events", "issues", "actors")


def contributor_dim(spark: SparkSession, root: str) -> DataFrame:
    """Issue authors and event actors conformed into one contributor dimension."""
    iss = issues(spark, root).select(F.coalesce("user_login", "author").alias("login"), "_extracted_at")
    ev = issue_events(spark, root).select(F.col("actor").alias("login"), "_extracted_at")
    dim = gold.conform_dimension([("issues", iss), ("events", ev)], normalize_code("login"))
    return dim.select(F.col("key").alias("login"), "first_source", "first_seen_at", F.col("sources").cast("bigint"))


def repo_daily_activity(spark: SparkSession, root: str) -> DataFrame:
    """Daily activity per repository with its current name, stored as a table."""
    ev = distinct_events(issue_events(spark, root), "repo_id", "actor", "event", "created_at")
    daily = ev.groupBy("repo_id", utc_date("created_at").alias("activity_date")).agg(
        F.count(F.lit(1)).alias("events_total"),
        F.count_if(F.col("event") == "opened").alias("opened"),
        F.count_if(F.col("event") == "closed").alias("closed"),
        F.count_if(F.col("event") == "commented").alias("commented"),
        F.count_distinct("actor").alias("actors"),
    )
    mart = daily.join(current_repo_names(repos(spark, root)), "repo_id", "left").select(
        "repo_id", "activity_date", "full_name", "events_total", "opened", "closed", "commented", "actors"
    )
    path = job_dir(spark, "repo_activity_mart")
    mart.write.parquet(path)
    return spark.read.parquet(path)


def issue_counts_mart(current: DataFrame, names: DataFrame) -> DataFrame:
    """Open and closed counts per repository over current issues; ``names`` holds (repo_id, full_name)."""
    s = normalize_code("state")
    counts = current.groupBy("repo_id").agg(
        F.count(F.lit(1)).alias("issues"),
        F.count_if(s == "open").alias("open_issues"),
        F.count_if(s == "closed").alias("closed_issues"),
    )
    return counts.join(names, "repo_id", "left").select(
        "repo_id", "full_name", "issues", "open_issues", "closed_issues"
    )


def repo_issue_mart(spark: SparkSession, root: str) -> DataFrame:
    """Issue counts per repository, after landing every issues run through the
    archive and Bronze; the mart's key is checked for NULLs and repeats."""
    from strata.plans.loads import land_issue_runs

    landed = land_issue_runs(spark, root)
    current = history.current_rows(landed, ["id"], ["repo_id", "state"])
    mart = issue_counts_mart(current, current_repo_names(repos(spark, root)))
    path = job_dir(spark, "repo_issue_mart")
    mart.write.parquet(path)
    stored = spark.read.parquet(path)
    bad = quality.check_not_null(stored, "repo_id").count() + quality.check_unique(stored, "repo_id").count()
    if bad:
        raise ValueError(f"repo_issue_mart key checks failed: {bad}")
    return stored


def issue_body_stats(spark: SparkSession, root: str) -> DataFrame:
    """A user DataFrame program: word, character and line counts of current bodies."""
    from strata.operators.models import python_model

    def program(current: DataFrame) -> DataFrame:
        body = current.where(F.col("body").isNotNull())
        return body.select(
            "id",
            F.size(words("body")).cast("bigint").alias("words"),
            F.length("body").cast("bigint").alias("chars"),
            (F.length("body") - F.length(F.regexp_replace("body", "\n", "")) + 1).cast("bigint").alias("lines"),
        )

    return python_model(program, current=current_issues(issues(spark, root), ["body"]))


def issues_per_known_repo(spark: SparkSession, root: str) -> DataFrame:
    """A user SQL model with a CTE over current issues and repositories."""
    from strata.operators.models import sql_model

    sql = """
        WITH cur AS (SELECT * FROM {current})
        SELECT repo_id, count(*) AS issues
        FROM cur
        WHERE repo_id IN (SELECT DISTINCT repo_id FROM {repos})
        GROUP BY repo_id
    """
    cur = current_issues(issues(spark, root), ["repo_id"])
    return sql_model(spark, sql, current=cur, repos=repos(spark, root))


def sorted_current_issues(spark: SparkSession, root: str) -> DataFrame:
    """Serving query: chosen columns of current issues by number, then id, NULLs last."""
    cur = current_issues(issues(spark, root), ["number", "title", "run_id"])
    return cur.select("id", "number", "title", "run_id").orderBy(
        F.col("number").asc_nulls_last(), F.col("id").asc_nulls_last()
    )


def bronze_load_log(spark: SparkSession, root: str) -> DataFrame:
    """Bag union by position of the lineage columns of all Bronze tables."""
    cols = ["_row_id", "run_id", "_extracted_at", "_loaded_at"]
    parts = [
        issues(spark, root).select(F.lit("issues").alias("resource"), *cols),
        issue_events(spark, root).select(F.lit("issue_events").alias("resource"), *cols),
        repos(spark, root).select(F.lit("repos").alias("resource"), *cols),
    ]
    return parts[0].union(parts[1]).union(parts[2])


def bronze_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows of each Bronze table, NULLs and repeats included."""
    parts = [
        read_table(spark, root, t).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(t).alias("table_name"), "row_count")
        for t in ("raw_issues", "raw_issue_events", "raw_repos")
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def incremental_issue_rows(spark: SparkSession, root: str) -> DataFrame:
    """Issue rows new since the cursor stored by earlier loads.

    Rows with a NULL cursor are not loaded; they are written to an error
    table in the job's folder.
    """
    raw = issues(spark, root)
    cutoff = _ts(LOAD_CUTOFF)
    kept, errors = incremental.incremental_filter(
        raw.where(F.col("_loaded_at") >= cutoff), raw.where(F.col("_loaded_at") < cutoff), "updated_at", ["id"]
    )
    errors.select("_row_id", "id", "run_id").write.parquet(job_dir(spark, "incremental_cursor_errors"))
    return kept.select("_row_id", "id", "updated_at")


def cursor_marks(spark: SparkSession, root: str) -> DataFrame:
    """High-water marks of the two incremental resources."""
    a = incremental.cursor_state(issues(spark, root), "updated_at", "github", "issues")
    b = incremental.cursor_state(issue_events(spark, root), "created_at", "github", "issue_events")
    return a.unionByName(b)


def load_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rows, loads, times and distinct keys per source, resource and run."""
    def summary(df: DataFrame, source, resource, key: str) -> DataFrame:
        return df.groupBy(source.alias("source"), resource.alias("resource"), "run_id").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("_load_id").alias("load_ids"),
            F.min("_extracted_at").alias("extracted_at"),
            F.min("_loaded_at").alias("loaded_at"),
            F.count_distinct(key).alias("distinct_keys"),
        )

    a = summary(issues(spark, root), F.col("_source"), F.col("_resource"), "id")
    b = summary(issue_events(spark, root), F.lit("github"), F.lit("issue_events"), "event_id")
    c = summary(repos(spark, root), F.lit("github"), F.lit("repos"), "repo_id")
    return a.unionByName(b).unionByName(c)


def issue_events_table(spark: SparkSession, root: str) -> DataFrame:
    """The append-only issue-event table, partitioned by event date.

    Events enter once, from the copy that arrived first; the append step
    anti-joins the stored table, so re-running over replayed or overlapping
    loads adds nothing.
    """
    path, events = job_dir(spark, "issue_events"), issue_events(spark, root)
    runs = bronze.runs_by_load_time(events, newest=False)
    # The earlier half of the loads, then all of them: what is stored stays as it is.
    append_issue_events(spark, events.where(F.col("run_id").isin(runs[: len(runs) // 2])), path)
    return append_issue_events(spark, events, path)


def append_issue_events(spark: SparkSession, incoming: DataFrame, path: str) -> DataFrame:
    """Append unseen events of ``incoming`` to the event table at ``path``."""
    from strata.sources import fs

    existing = None
    if fs.exists(spark, path):
        # Copies of an event share its time, so only the incoming days can hold it.
        days = [r[0] for r in incoming.select(utc_date("created_at")).distinct().collect()]
        day = F.col("event_date")
        existing = spark.read.schema("event_id bigint, event_date date").parquet(path)
        existing = existing.where(day.isin([d for d in days if d is not None]) | day.isNull())
    cols = ["event_id", "issue_id", "repo_id", "actor", "event", "label", "created_at", "payload", "run_id", "_loaded_at", "_extracted_at", "_row_id"]
    fresh = gold.append_events(existing, incoming.select(*cols), "event_id")
    out = fresh.select(
        "event_id", "issue_id", "repo_id", "actor", "event", "label", "created_at",
        utc_date("created_at").alias("event_date"), "payload", "run_id", "_loaded_at",
    )
    out.hint("rebalance", "event_date").write.mode("append").partitionBy("event_date").parquet(path)
    stored = spark.read.parquet(path)
    return stored.select(
        "event_id", "issue_id", "repo_id", "actor", "event", "label", "created_at", "event_date", "payload", "run_id", "_loaded_at"
    )


# -- reference SQL (DuckDB) stating what the jobs above return --------------

_NEWEST_ISSUE = """
    SELECT * FROM raw_issues
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY _extracted_at DESC, _loaded_at DESC, _row_id DESC) = 1
"""
_NEWEST_REPO = """
    SELECT * FROM raw_repos
    QUALIFY row_number() OVER (PARTITION BY repo_id ORDER BY _extracted_at DESC, _loaded_at DESC, _row_id DESC) = 1
"""
_ONE_PER_EVENT = """
    SELECT * FROM raw_issue_events
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY _loaded_at, _extracted_at, _row_id) = 1
"""
_TRIM = "lower(regexp_replace({0}, '^\\s+|\\s+$', '', 'g'))"
_ISO = "^\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d+)?(Z|[+-]\\d{2}:\\d{2})$"

CURRENT_ISSUES_SQL = f"""
    SELECT id, _row_id, run_id, _extracted_at, updated_at, state, title FROM ({_NEWEST_ISSUE})
"""

STAGED_ISSUES_SQL = f"""
    SELECT _row_id, run_id, _extracted_at, _loaded_at, id AS issue_id,
           {_TRIM.format('repo')} AS repo_name,
           CASE WHEN {_TRIM.format('state')} IN ('open', 'closed') THEN {_TRIM.format('state')} END AS state,
           regexp_replace(title, '^\\s+|\\s+$', '', 'g') AS title,
           coalesce(user_login, author) AS author_login,
           CASE WHEN labels IS NOT NULL THEN list_transform(labels, lambda x: x.name) END AS label_names,
           reactions.total_count AS reactions_total,
           CASE WHEN regexp_matches(regexp_replace(comments, '^\\s+|\\s+$', '', 'g'), '^[0-9]+$')
                THEN TRY_CAST(regexp_replace(comments, '^\\s+|\\s+$', '', 'g') AS BIGINT) END AS comment_count,
           CASE WHEN regexp_matches(created_at, '{_ISO}') THEN TRY_CAST(created_at AS TIMESTAMPTZ) END AS created_at,
           updated_at,
           CASE WHEN regexp_matches(closed_at, '{_ISO}') THEN TRY_CAST(closed_at AS TIMESTAMPTZ) END AS closed_at,
           CAST(id AS VARCHAR) || '|' || run_id AS row_key
    FROM raw_issues
"""

REPO_ISSUE_COUNTS_SQL = f"""
    WITH cur AS ({_NEWEST_ISSUE}), names AS ({_NEWEST_REPO})
    SELECT c.repo_id, n.full_name, CAST(count(*) AS BIGINT) AS issues,
           CAST(count(*) FILTER (WHERE {_TRIM.format('c.state')} = 'open') AS BIGINT) AS open_issues,
           CAST(count(*) FILTER (WHERE {_TRIM.format('c.state')} = 'closed') AS BIGINT) AS closed_issues
    FROM cur c LEFT JOIN names n ON c.repo_id = n.repo_id
    GROUP BY c.repo_id, n.full_name
"""

OPEN_MAIN_REPO_SQL = "SELECT _row_id, id, run_id, state FROM raw_issues WHERE state = 'open' AND repo_id = 1000"

REPO_SCD2_SQL = """
    WITH o AS (
        SELECT repo_id, full_name, language, archived, _extracted_at, _loaded_at, _row_id,
               lag(struct_pack(full_name, language, archived)) OVER w AS prev
        FROM raw_repos
        WINDOW w AS (PARTITION BY repo_id ORDER BY _extracted_at, _loaded_at, _row_id)
    ), v AS (
        SELECT * FROM o
        WHERE prev IS NULL OR prev IS DISTINCT FROM struct_pack(full_name, language, archived)
    )
    SELECT repo_id, full_name, language, archived, _extracted_at AS valid_from,
           lead(_extracted_at) OVER (PARTITION BY repo_id ORDER BY _extracted_at, _loaded_at, _row_id) AS valid_to,
           lead(_extracted_at) OVER (PARTITION BY repo_id ORDER BY _extracted_at, _loaded_at, _row_id) IS NULL AS is_current
    FROM v
"""

ISSUE_STATE_SCD2_SQL = f"""
    WITH o AS (
        SELECT id, {_TRIM.format('state')} AS state_std, title, _extracted_at, _loaded_at, _row_id,
               lag(struct_pack(s := {_TRIM.format('state')}, t := title)) OVER w AS prev
        FROM raw_issues
        WINDOW w AS (PARTITION BY id ORDER BY _extracted_at, _loaded_at, _row_id)
    ), v AS (
        SELECT * FROM o WHERE prev IS NULL OR prev IS DISTINCT FROM struct_pack(s := state_std, t := title)
    )
    SELECT id, state_std, title, _extracted_at AS valid_from,
           lead(_extracted_at) OVER (PARTITION BY id ORDER BY _extracted_at, _loaded_at, _row_id) AS valid_to,
           lead(_extracted_at) OVER (PARTITION BY id ORDER BY _extracted_at, _loaded_at, _row_id) IS NULL AS is_current
    FROM v
"""

ISSUE_EVENTS_TABLE_SQL = f"""
    SELECT event_id, issue_id, repo_id, actor, event, label, created_at,
           CAST(timezone('UTC', created_at) AS DATE) AS event_date, payload, run_id, _loaded_at
    FROM ({_ONE_PER_EVENT})
"""

REPO_DAILY_ACTIVITY_SQL = f"""
    WITH ev AS ({_ONE_PER_EVENT}), names AS ({_NEWEST_REPO})
    SELECT e.repo_id, CAST(timezone('UTC', e.created_at) AS DATE) AS activity_date, n.full_name,
           CAST(count(*) AS BIGINT) AS events_total,
           CAST(count(*) FILTER (WHERE event = 'opened') AS BIGINT) AS opened,
           CAST(count(*) FILTER (WHERE event = 'closed') AS BIGINT) AS closed,
           CAST(count(*) FILTER (WHERE event = 'commented') AS BIGINT) AS commented,
           CAST(count(DISTINCT actor) AS BIGINT) AS actors
    FROM ev e LEFT JOIN names n ON e.repo_id = n.repo_id
    GROUP BY ALL
"""

ISSUES_AS_OF_SQL = """
    SELECT id, _row_id, run_id, _extracted_at, updated_at, state FROM raw_issues
    WHERE _extracted_at <= TIMESTAMPTZ '2025-03-15 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY _extracted_at DESC, _loaded_at DESC, _row_id DESC) = 1
"""

REPO_SNAPSHOT_SQL = """
    WITH latest AS (SELECT arg_max(run_id, (_extracted_at, _loaded_at, _row_id)) AS run_id FROM raw_repos)
    SELECT repo_id, full_name, stars, language, archived, _extracted_at FROM raw_repos
    WHERE run_id = (SELECT run_id FROM latest)
    QUALIFY row_number() OVER (PARTITION BY repo_id ORDER BY _extracted_at DESC, _loaded_at DESC, _row_id DESC) = 1
"""

EVENTS_WITH_REPO_VERSION_SQL = f"""
    WITH dim AS ({REPO_SCD2_SQL}), ev AS ({_ONE_PER_EVENT})
    SELECT e.event_id, e.repo_id, e.created_at, d.full_name, d.language, d.archived, d.valid_from
    FROM ev e LEFT JOIN dim d ON e.repo_id = d.repo_id AND d.valid_from <= e.created_at
         AND (d.valid_to IS NULL OR e.created_at < d.valid_to)
"""

ISSUE_EVENT_FACT_SQL = f"""
    WITH ev AS ({_ONE_PER_EVENT}), snap AS ({REPO_SNAPSHOT_SQL})
    SELECT e.event_id,
           CASE WHEN e.issue_id IN (SELECT id FROM raw_issues) THEN e.issue_id END AS issue_key,
           CASE WHEN e.repo_id IN (SELECT repo_id FROM snap) THEN e.repo_id END AS repo_key,
           e.event, e.label, e.event = 'commented' AS is_comment, e.created_at
    FROM ev e
"""

ISSUE_TRIAGE_SQL = f"""
    WITH cur AS ({_NEWEST_ISSUE}), ev AS ({_ONE_PER_EVENT}),
    sat AS (SELECT issue_id, count(*) FILTER (WHERE event = 'labeled') AS label_events, max(created_at) AS last_event_at
            FROM ev GROUP BY issue_id)
    SELECT c.id, {_TRIM.format('c.state')} AS state_std, CAST(coalesce(s.label_events, 0) AS BIGINT) AS label_events,
           s.last_event_at,
           CASE WHEN {_TRIM.format('c.state')} = 'open'
                     AND (s.last_event_at IS NULL OR s.last_event_at < TIMESTAMPTZ '2025-05-01 00:00:00+00') THEN 'stale'
                WHEN {_TRIM.format('c.state')} = 'open' THEN 'active'
                WHEN {_TRIM.format('c.state')} = 'closed' THEN 'done' END AS triage
    FROM cur c LEFT JOIN sat s ON c.id = s.issue_id
"""

LABELS_PER_REPO_SQL = f"""
    WITH cur AS ({_NEWEST_ISSUE}),
    l AS (SELECT id, repo_id, {_TRIM.format('state')} AS s, unnest(labels).name AS label_name FROM cur)
    SELECT repo_id, label_name, CAST(count(DISTINCT id) AS BIGINT) AS issues,
           CAST(count(DISTINCT id) FILTER (WHERE s = 'open') AS BIGINT) AS open_issues
    FROM l GROUP BY ALL
"""

WEEKLY_EVENTS_SQL = f"""
    WITH ev AS ({_ONE_PER_EVENT})
    SELECT repo_id, CAST(date_trunc('week', CAST(timezone('UTC', created_at) AS DATE)) AS DATE) AS week_start, event,
           CAST(count(*) AS BIGINT) AS events, CAST(count(DISTINCT issue_id) AS BIGINT) AS issues,
           CAST(count(DISTINCT actor) AS BIGINT) AS actors
    FROM ev GROUP BY ALL
"""

CONTRIBUTOR_DIM_SQL = f"""
    WITH u AS (
        SELECT {_TRIM.format('coalesce(user_login, author)')} AS login, 0 AS src, _extracted_at FROM raw_issues
        UNION ALL
        SELECT {_TRIM.format('actor')}, 1, _extracted_at FROM raw_issue_events
    )
    SELECT login, CASE WHEN min(src) = 0 THEN 'issues' ELSE 'events' END AS first_source,
           min(_extracted_at) AS first_seen_at, CAST(count(DISTINCT src) AS BIGINT) AS sources
    FROM u WHERE login IS NOT NULL GROUP BY login
"""

STANDARDIZED_CODES_SQL = f"""
    SELECT _row_id, CASE WHEN {_TRIM.format('state')} IN ('open', 'closed') THEN {_TRIM.format('state')} END AS state_std,
           {_TRIM.format('repo')} AS repo_std
    FROM raw_issues
"""

ROW_KEYS_SQL = "SELECT _row_id, CAST(id AS VARCHAR) || '|' || run_id AS row_key FROM raw_issues"
AUTHOR_LOGINS_SQL = "SELECT _row_id, coalesce(user_login, author) AS author_login FROM raw_issues"

TYPED_COLUMNS_SQL = f"""
    SELECT _row_id,
           CASE WHEN regexp_matches(regexp_replace(comments, '^\\s+|\\s+$', '', 'g'), '^[+-]?[0-9]+$')
                THEN TRY_CAST(regexp_replace(comments, '^\\s+|\\s+$', '', 'g') AS BIGINT) END AS comment_count,
           CASE WHEN regexp_matches(created_at, '{_ISO}') THEN TRY_CAST(created_at AS TIMESTAMPTZ) END AS created_at,
           CASE WHEN regexp_matches(closed_at, '{_ISO}') THEN TRY_CAST(closed_at AS TIMESTAMPTZ) END AS closed_at
    FROM raw_issues
"""

REQUIRED_VALUES_SQL = """
    SELECT _row_id, id, title, coalesce(body, '') AS body, coalesce(milestone, 'none') AS milestone, updated_at
    FROM raw_issues
    WHERE updated_at IS NOT NULL AND title IS NOT NULL AND length(regexp_replace(title, '^\\s+|\\s+$', '', 'g')) > 0
"""

LABEL_CHILDREN_SQL = """
    SELECT _row_id AS _parent_id, CAST(i - 1 AS BIGINT) AS _list_idx, labels[i].name AS name, labels[i].color AS color
    FROM (SELECT _row_id, labels, generate_subscripts(labels, 1) AS i FROM raw_issues WHERE len(labels) > 0)
"""

ISSUES_WITH_LABELS_SQL = f"""
    SELECT r._row_id, r.id, c._list_idx, c.name AS label_name, c.color AS label_color
    FROM raw_issues r LEFT JOIN ({LABEL_CHILDREN_SQL}) c ON r._row_id = c._parent_id
"""

DEDUPLICATED_PAYLOADS_SQL = """
    SELECT _row_id, run_id, _extracted_at, id, updated_at FROM raw_issues
    QUALIFY row_number() OVER (
        PARTITION BY id, repo_id, repo, number, title, state, author, user_login, labels, reactions, comments,
                     created_at, updated_at, closed_at, body, milestone
        ORDER BY _extracted_at, _loaded_at, _row_id) = 1
"""

SORTED_CURRENT_SQL = f"""
    SELECT id, number, title, run_id FROM ({_NEWEST_ISSUE}) ORDER BY number ASC NULLS LAST, id ASC NULLS LAST
"""

LOAD_LOG_SQL = """
    SELECT 'issues' AS resource, _row_id, run_id, _extracted_at, _loaded_at FROM raw_issues
    UNION ALL SELECT 'issue_events', _row_id, run_id, _extracted_at, _loaded_at FROM raw_issue_events
    UNION ALL SELECT 'repos', _row_id, run_id, _extracted_at, _loaded_at FROM raw_repos
"""

ROW_COUNTS_SQL = """
    SELECT 'raw_issues' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM raw_issues
    UNION ALL SELECT 'raw_issue_events', CAST(count(*) AS BIGINT) FROM raw_issue_events
    UNION ALL SELECT 'raw_repos', CAST(count(*) AS BIGINT) FROM raw_repos
"""

INCREMENTAL_ROWS_SQL = """
    WITH loaded AS (SELECT * FROM raw_issues WHERE _loaded_at < TIMESTAMPTZ '2025-04-01 00:00:00+00'),
    incoming AS (SELECT * FROM raw_issues WHERE _loaded_at >= TIMESTAMPTZ '2025-04-01 00:00:00+00')
    SELECT i._row_id, i.id, i.updated_at FROM incoming i
    WHERE i.updated_at IS NOT NULL
      AND (i.updated_at >= (SELECT max(updated_at) FROM loaded) OR (SELECT max(updated_at) FROM loaded) IS NULL)
      AND NOT EXISTS (SELECT 1 FROM loaded l WHERE l.id = i.id AND l.updated_at = i.updated_at)
"""

CURSOR_MARKS_SQL = """
    SELECT 'github' AS source, 'issues' AS resource, max(updated_at) AS cursor_max,
           CAST(count(*) FILTER (WHERE updated_at = (SELECT max(updated_at) FROM raw_issues)) AS BIGINT) AS rows_at_max,
           max(_loaded_at) AS last_loaded_at
    FROM raw_issues
    UNION ALL
    SELECT 'github', 'issue_events', max(created_at),
           CAST(count(*) FILTER (WHERE created_at = (SELECT max(created_at) FROM raw_issue_events)) AS BIGINT),
           max(_loaded_at)
    FROM raw_issue_events
"""

LOAD_SUMMARY_SQL = """
    SELECT _source AS source, _resource AS resource, run_id, CAST(count(*) AS BIGINT) AS rows,
           CAST(count(DISTINCT _load_id) AS BIGINT) AS load_ids, min(_extracted_at) AS extracted_at,
           min(_loaded_at) AS loaded_at, CAST(count(DISTINCT id) AS BIGINT) AS distinct_keys
    FROM raw_issues GROUP BY ALL
    UNION ALL
    SELECT 'github', 'issue_events', run_id, count(*), count(DISTINCT _load_id), min(_extracted_at), min(_loaded_at),
           count(DISTINCT event_id)
    FROM raw_issue_events GROUP BY ALL
    UNION ALL
    SELECT 'github', 'repos', run_id, count(*), count(DISTINCT _load_id), min(_extracted_at), min(_loaded_at),
           count(DISTINCT repo_id)
    FROM raw_repos GROUP BY ALL
"""

ISSUES_PER_KNOWN_REPO_SQL = f"""
    WITH cur AS ({_NEWEST_ISSUE})
    SELECT repo_id, CAST(count(*) AS BIGINT) AS issues FROM cur
    WHERE repo_id IN (SELECT DISTINCT repo_id FROM raw_repos) GROUP BY repo_id
"""

PUBLISHED_ISSUES_SQL = f"""
    SELECT id AS issue_id, repo AS repository, number AS issue_number, {_TRIM.format('state')} AS status,
           updated_at AS last_updated
    FROM ({_NEWEST_ISSUE})
"""

REPO_DIM_SCD1_COLUMNS_SQL = f"""
    SELECT repo_id, full_name, owner, language, stars, archived, _extracted_at AS last_seen_at FROM ({_NEWEST_REPO})
"""

CURRENT_STREAMED_ISSUES_SQL = f"""
    SELECT id, _row_id, run_id, _extracted_at, updated_at, state FROM ({_NEWEST_ISSUE})
"""
CURRENT_ISSUE_STATE_SQL = f"SELECT id, updated_at, state, title FROM ({_NEWEST_ISSUE})"
RECENT_RUNS_SQL = """
    SELECT _row_id, run_id, _extracted_at, _loaded_at, id, updated_at, state FROM raw_issues
    WHERE run_id IN (SELECT run_id FROM raw_issues GROUP BY run_id ORDER BY max(_loaded_at) DESC LIMIT 3)
"""
BRONZE_ROWS_SQL = "SELECT _row_id, run_id, id, updated_at FROM raw_issues"
STAGING_VIEW_SQL = "SELECT _row_id, run_id, id AS issue_id, CAST(id AS VARCHAR) || '|' || run_id AS row_key FROM raw_issues"
EVENTS_PER_REPO_SQL = "SELECT repo_id, CAST(count(DISTINCT event_id) AS BIGINT) AS events FROM raw_issue_events GROUP BY repo_id"
FLAT_EVENT_PAYLOADS_SQL = """
    SELECT _row_id, event_id,
           json_extract_string(payload, '$.label.name') AS label__name,
           json_extract_string(payload, '$.label.color') AS label__color,
           TRY_CAST(json_extract(payload, '$.comment_id') AS BIGINT) AS comment_id,
           TRY_CAST(json_extract(payload, '$.body_length') AS BIGINT) AS body_length,
           json_extract_string(payload, '$.commit_id') AS commit_id,
           json_extract_string(payload, '$.rename.from') AS rename__from,
           json_extract_string(payload, '$.rename.to') AS rename__to
    FROM raw_issue_events
"""


def issue_close_times(spark: SparkSession, root: str) -> DataFrame:
    """Lifecycle fact: per issue with events, when it was first opened and
    first closed, how often it was reopened, and hours to first close.

    Events are reduced to one per event id first; one grouped aggregate per
    issue, computed partially before the shuffle.
    """
    ev = distinct_events(issue_events(spark, root), "issue_id", "event", "created_at")
    per_issue = ev.groupBy("issue_id").agg(
        F.min(F.when(F.col("event") == "opened", F.col("created_at"))).alias("opened_at"),
        F.min(F.when(F.col("event") == "closed", F.col("created_at"))).alias("first_closed_at"),
        F.count_if(F.col("event") == "reopened").alias("reopens"),
        F.count(F.lit(1)).alias("events"),
    )
    hours = (F.unix_micros("first_closed_at") - F.unix_micros("opened_at")) / F.lit(3_600_000_000)
    return per_issue.select(
        "issue_id", "opened_at", "first_closed_at", "reopens", "events",
        F.when(F.col("first_closed_at") >= F.col("opened_at"), F.round(hours, 3)).alias("hours_to_close"),
    )


ISSUE_CLOSE_TIMES_SQL = f"""
    WITH ev AS ({_ONE_PER_EVENT}),
    g AS (
        SELECT issue_id, min(created_at) FILTER (WHERE event = 'opened') AS opened_at,
               min(created_at) FILTER (WHERE event = 'closed') AS first_closed_at,
               CAST(count(*) FILTER (WHERE event = 'reopened') AS BIGINT) AS reopens, CAST(count(*) AS BIGINT) AS events
        FROM ev GROUP BY issue_id
    )
    SELECT issue_id, opened_at, first_closed_at, reopens, events,
           CASE WHEN first_closed_at >= opened_at
                THEN round((epoch_us(first_closed_at) - epoch_us(opened_at)) / 3600000000.0, 3) END AS hours_to_close
    FROM g
"""


def weekly_backlog(events: DataFrame) -> DataFrame:
    """Issues opened, closed and still open per repository and week, from distinct events.

    Only changes count: closing an issue that isn't open, or opening an open one,
    changes nothing.
    """
    ev = events.where(F.col("event").isin("opened", "reopened", "closed")).withColumn("open", F.col("event") != "closed")
    per_issue = Window.partitionBy("repo_id", "issue_id").orderBy("created_at", "event_id")
    changes = ev.withColumn("before", F.coalesce(F.lag("open").over(per_issue), F.lit(False))).where("open <> before")
    weeks = changes.groupBy("repo_id", week_start("created_at").alias("week_start")).agg(
        F.count_if("open").alias("opened"), F.count_if(~F.col("open")).alias("closed")
    )
    so_far = Window.partitionBy("repo_id").orderBy("week_start").rowsBetween(Window.unboundedPreceding, 0)
    return weeks.withColumn("open_issues", F.sum(F.col("opened") - F.col("closed")).over(so_far))


def issue_backlog(spark: SparkSession, root: str) -> DataFrame:
    """The weekly backlog of every repository, as a table."""
    ev = distinct_events(issue_events(spark, root), "repo_id", "issue_id", "event", "created_at")
    path = job_dir(spark, "issue_backlog")
    weekly_backlog(ev).write.parquet(path)
    return spark.read.parquet(path)


ISSUE_BACKLOG_SQL = f"""
    WITH e AS (
        SELECT *, event <> 'closed' AS o FROM ({_ONE_PER_EVENT}) WHERE event IN ('opened', 'reopened', 'closed')
    ), c AS (
        SELECT * FROM (SELECT *, coalesce(lag(o) OVER (PARTITION BY repo_id, issue_id ORDER BY created_at, event_id), false) AS was FROM e)
        WHERE o <> was
    ), w AS (
        SELECT repo_id, CAST(date_trunc('week', created_at) AS DATE) AS week_start,
               count(*) FILTER (WHERE o) AS opened, count(*) FILTER (WHERE NOT o) AS closed
        FROM c GROUP BY ALL
    )
    SELECT *, CAST(sum(opened - closed) OVER (PARTITION BY repo_id ORDER BY week_start) AS BIGINT) AS open_issues FROM w
"""


def issue_dim(spark: SparkSession, root: str) -> DataFrame:
    """One issue dimension from issues and events, also for issues known from events only.

    Each attribute is the newest that the issues endpoint gave, else the newest that
    the issue's events tell.
    """
    event = F.col("event")
    iss = issues(spark, root).select(
        F.col("id").alias("issue_id"), "title", F.coalesce("user_login", "author").alias("author"), canonical_state("state").alias("state"),
        parse_iso_instant("created_at").alias("created_at"), "_extracted_at", "_loaded_at", "_row_id")
    told = issue_events(spark, root).select(
        "issue_id", F.when(event == "renamed", F.get_json_object("payload", "$.rename.to")).alias("title"), F.when(event == "opened", F.col("actor")).alias("author"),
        F.when(event.isin("opened", "reopened"), "open").when(event == "closed", "closed").alias("state"),
        F.when(event == "opened", F.col("created_at")).alias("created_at"), F.col("created_at").alias("_at"), "event_id", "_row_id")
    return gold.conform_attributes(
        [("issues", iss, ["_extracted_at", "_loaded_at", "_row_id"]), ("events", told, ["_at", "event_id", "_row_id"])],
        "issue_id", ["title", "author", "state", "created_at"])


_NEWEST_OF = "arg_max({0}, ({1})) FILTER (WHERE {0} IS NOT NULL)"
ISSUE_DIM_SQL = f"""
    WITH i AS (
        SELECT id AS issue_id, title, coalesce(user_login, author) AS author, CASE WHEN {_TRIM.format('state')} IN ('open', 'closed') THEN {_TRIM.format('state')} END AS state,
               CASE WHEN regexp_matches(created_at, '{_ISO}') THEN TRY_CAST(created_at AS TIMESTAMPTZ) END AS created_at, (_extracted_at, _loaded_at, _row_id) AS o
        FROM raw_issues
    ), e AS (
        SELECT issue_id, CASE WHEN event = 'renamed' THEN json_extract_string(payload, '$.rename.to') END AS title, CASE WHEN event = 'opened' THEN actor END AS author,
               CASE WHEN event IN ('opened', 'reopened') THEN 'open' WHEN event = 'closed' THEN 'closed' END AS state,
               CASE WHEN event = 'opened' THEN created_at END AS created_at, (created_at, event_id, _row_id) AS o
        FROM raw_issue_events
    ), bi AS (SELECT issue_id, {', '.join(f"{_NEWEST_OF.format(c, 'o')} AS {c}" for c in ('title', 'author', 'state', 'created_at'))} FROM i GROUP BY issue_id),
    be AS (SELECT issue_id, {', '.join(f"{_NEWEST_OF.format(c, 'o')} AS {c}" for c in ('title', 'author', 'state', 'created_at'))} FROM e GROUP BY issue_id)
    SELECT coalesce(bi.issue_id, be.issue_id) AS issue_id, coalesce(bi.title, be.title) AS title, coalesce(bi.author, be.author) AS author,
           coalesce(bi.state, be.state) AS state, coalesce(bi.created_at, be.created_at) AS created_at,
           CASE WHEN bi.issue_id IS NOT NULL THEN 'issues' ELSE 'events' END AS first_source
    FROM bi FULL JOIN be ON bi.issue_id = be.issue_id WHERE coalesce(bi.issue_id, be.issue_id) IS NOT NULL
"""
