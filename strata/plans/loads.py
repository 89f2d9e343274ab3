"""Loading jobs: archive and Bronze writes, replays, schemaless records,
schema evolution and table recovery.

Written files go to a fresh folder under the shared root of the session.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.text import parse_iso_instant
from strata.operators import lineage, staging
from strata.operators.models import materialize_table, materialize_view, publish
from strata.plans import github
from strata.session import job_dir, read_table, table_name
from strata.sources import archive, bronze, fs, records, warehouse

ISSUE_SOURCE, ISSUE_ENDPOINT = "github", "issues"
POKEMON_SOURCE, POKEMON_ENDPOINT = "pokeapi", "pokemon"
LINEAGE_COLUMNS = ["_row_id", "run_id", "_load_id", "_source", "_resource", "_extracted_at", "_loaded_at"]


class StopRequested(RuntimeError):
    """Raised by a job asked to stop between its archive and Bronze writes."""


def _now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def payload_schema(df: DataFrame, payload: Sequence[str]) -> T.StructType:
    return T.StructType([df.schema[c] for c in payload])


def archived_records(lines: DataFrame, schema: T.StructType) -> DataFrame:
    """Archive lines parsed back into payload columns, ``run_id`` and the
    record's own ``_extracted_at``."""
    full = T.StructType(schema.fields + [T.StructField("run_id", T.StringType()), T.StructField("_extracted_at", T.StringType())])
    parsed = lines.select(F.from_json("line", full, archive.JSON_OPTIONS).alias("r"))
    return parsed.select(
        *[F.col(f"r.`{f.name}`").alias(f.name) for f in schema.fields],
        F.col("r.run_id").alias("run_id"),
        parse_iso_instant(F.col("r._extracted_at")).alias("_extracted_at"),
    )


def _digests(lines: DataFrame, run: Column | str, line: str) -> dict[str, tuple]:
    """Per run, the number of lines and two sums of their hashes: equal for the
    same lines in any order."""
    total = lambda *parts: F.sum(F.xxhash64(*parts).cast("decimal(38,0)"))
    rows = lines.groupBy(F.col(run) if isinstance(run, str) else run).agg(F.count(F.lit(1)), total(line), total(line, F.lit(1))).collect()
    return {r[0]: tuple(r)[1:] for r in rows}


def dual_load(
    df: DataFrame,
    archive_root: str,
    bronze_path: str,
    source: str,
    endpoint: str,
    payload: Sequence[str],
    loaded_at: datetime | None,
    stop_after_archive: bool = False,
    stamp: bool = True,
) -> DataFrame:
    """Land each run of ``df`` once in the archive, then in Bronze.

    Bronze loads from the archive (the durable copy), never from ``df``
    again, so both hold the same records.  Resumable: a complete archive
    folder is reused, a folder an interrupted attempt left without its
    completion marker is rewritten whole, a Bronze partition whose row count
    matches its archive is kept and one that does not is rewritten.  With
    ``stamp=False`` the rows already carry their lineage (listed in
    ``payload``), which the archive keeps and Bronze reuses unchanged.
    A run id that was loaded with other records is refused before anything is
    written.
    Returns ``run_id, archive_rows, bronze_rows`` for the runs of ``df``.
    """
    spark = df.sparkSession
    base = archive.endpoint_dir(archive_root, source, endpoint)
    runs = sorted(r.run_id for r in df.select("run_id").distinct().collect())
    present = archive.run_dirs(spark, base)
    complete = {r for r, d in present.items() if fs.is_complete(spark, d)}
    loaded = bronze.loaded_runs(spark, bronze_path)
    again = sorted(complete & set(runs))
    if again:
        archived = archive.read_archive_files(spark, archive_root, source, endpoint, again)
        before = _digests(archived, F.get_json_object("line", "$.run_id"), "line")
        now = _digests(archive.to_lines(df.where(F.col("run_id").isin(again)), payload), "run_id", "value")
        again = [r for r in again if before.get(r) != now.get(r)]
    # Bronze is written from complete archive runs only, so a run that it holds without one came from elsewhere.
    reused = sorted({*again, *(loaded & set(runs) - complete)})
    if reused:
        raise bronze.RunAlreadyLoaded(f"run ids already loaded with other records: {reused[:5]}")
    for run in sorted((set(present) - complete) & set(runs)):
        lines = archive.to_lines(df.where(F.col("run_id") == run), payload).select("value")
        lines.write.mode("overwrite").option("compression", "gzip").text(present[run])
        fs.mark_complete(spark, present[run])
    fresh = [r for r in runs if r not in present]
    if fresh:
        archive.write_archive(df.where(F.col("run_id").isin(fresh)), archive_root, source, endpoint, payload)
    if stop_after_archive:
        raise StopRequested("stopped between the archive and Bronze writes")

    schema = payload_schema(df, payload)
    lines = archive.read_archive_files(spark, archive_root, source, endpoint, runs)
    recs = archived_records(lines, schema)
    if stamp:
        recs = recs.withColumn("_loaded_at", F.lit(loaded_at).cast("timestamp"))
        stamped = lineage.stamp_lineage(recs, None, source, endpoint, payload)
    else:
        stamped = recs
    # The record's own run id: a path spells some characters differently.
    archived_counts = lines.groupBy(F.get_json_object("line", "$.run_id").alias("run_id")).agg(
        F.count(F.lit(1)).alias("archive_rows")
    )
    if loaded & set(runs):
        have = bronze.scan_bronze(spark, bronze_path, stamped.schema).where(F.col("run_id").isin(sorted(loaded & set(runs))))
        counts = {r.run_id: r.n for r in have.groupBy("run_id").agg(F.count(F.lit(1)).alias("n")).collect()}
        want = {r.run_id: r.archive_rows for r in archived_counts.collect()}
        for run in sorted(loaded & set(runs)):
            if counts.get(run) != want.get(run):
                bronze.overwrite_run(stamped, bronze_path, run)
    todo = [r for r in runs if r not in loaded]
    if todo:
        bronze.append_bronze(stamped.where(F.col("run_id").isin(todo)), bronze_path, todo)
    stored = bronze.scan_bronze(spark, bronze_path, stamped.schema, runs)
    bronze_counts = stored.groupBy("run_id").agg(F.count(F.lit(1)).alias("bronze_rows"))
    return archived_counts.join(bronze_counts, "run_id", "full_outer").select(
        "run_id",
        F.coalesce("archive_rows", F.lit(0)).cast("bigint").alias("archive_rows"),
        F.coalesce("bronze_rows", F.lit(0)).cast("bigint").alias("bronze_rows"),
    )


def _issue_runs(spark: SparkSession, root: str) -> DataFrame:
    return github.issues(spark, root).select(*github.ISSUE_PAYLOAD, "run_id", "_extracted_at", "_loaded_at")


def issues_dual_load(spark: SparkSession, root: str) -> DataFrame:
    """Land every issues run in the archive and a new Bronze table, stopping
    once between the two writes and resuming: the counts per run show that
    nothing was lost or doubled."""
    src = _issue_runs(spark, root)
    work = job_dir(spark, "issues_dual_load")
    first_half = bronze.runs_by_load_time(src, newest=False)
    first_half = first_half[: max(1, len(first_half) // 2)]
    loaded_at = _now()
    try:
        dual_load(src.where(F.col("run_id").isin(first_half)), f"{work}/archive", f"{work}/bronze",
                  ISSUE_SOURCE, ISSUE_ENDPOINT, github.ISSUE_PAYLOAD, loaded_at, stop_after_archive=True)
    except StopRequested:
        pass
    return dual_load(src, f"{work}/archive", f"{work}/bronze", ISSUE_SOURCE, ISSUE_ENDPOINT, github.ISSUE_PAYLOAD, loaded_at)


def _land_with_lineage(spark: SparkSession, src: DataFrame, endpoint: str) -> DataFrame:
    """Land every run, its source lineage included, through the archive into a
    new Bronze table and return that table."""
    work = job_dir(spark, f"{endpoint}_landing")
    kept = [c for c in src.columns if c not in ("run_id", "_extracted_at")]
    dual_load(src, f"{work}/archive", f"{work}/bronze", ISSUE_SOURCE, endpoint, kept, None, stamp=False)
    schema = T.StructType([src.schema[c] for c in kept] + [T.StructField("_extracted_at", T.TimestampType()), T.StructField("run_id", T.StringType())])
    return bronze.scan_bronze(spark, f"{work}/bronze", schema)


def land_issue_runs(spark: SparkSession, root: str) -> DataFrame:
    """A new Bronze table of all issues runs, landed through the archive."""
    kept = github.ISSUE_PAYLOAD + ["_row_id", "_load_id", "_source", "_resource", "_loaded_at", "run_id", "_extracted_at"]
    return _land_with_lineage(spark, github.issues(spark, root).select(*kept), ISSUE_ENDPOINT)


def repo_issue_mart_from_landing(spark: SparkSession, root: str) -> DataFrame:
    """Issue counts per repository from landed issues and landed repositories
    alone, which shows that landing keeps the source's lineage."""
    landed = land_issue_runs(spark, root)
    repositories = _land_with_lineage(spark, github.repos(spark, root), "repos")
    return github.issue_counts_mart(github.current_issues(landed, ["repo_id", "state"]), github.current_repo_names(repositories))


def issue_archive_runs(spark: SparkSession, root: str) -> DataFrame:
    """Write every issues run once as gzip JSON lines and count the lines
    readable back from each run folder."""
    src = _issue_runs(spark, root)
    base = job_dir(spark, "issue_archive")
    archive.write_archive(src, base, ISSUE_SOURCE, ISSUE_ENDPOINT, github.ISSUE_PAYLOAD)
    lines = archive.read_archive_files(spark, base, ISSUE_SOURCE, ISSUE_ENDPOINT)
    return lines.groupBy(
        F.regexp_extract("path", r"/dt=([^/]+)/", 1).cast("date").alias("dt"),
        F.get_json_object("line", "$.run_id").alias("run_id"),
    ).agg(F.count(F.lit(1)).alias("lines"))


def _dealt_by_run(df: DataFrame, label: str) -> DataFrame:
    """The same rows in one folder per run, so that each of many appends reads
    only its own run."""
    arrived = job_dir(df.sparkSession, label)
    df.hint("rebalance", "run_id").write.partitionBy("run_id").parquet(arrived)
    return bronze.scan_bronze(df.sparkSession, arrived, df.schema)


def bronze_appended_run_by_run(spark: SparkSession, root: str) -> DataFrame:
    """Append every issues run as its own load in load-time order, then try
    the first run again (refused); read back the table."""
    raw = github.issues(spark, root)
    path = job_dir(spark, "bronze_issues")
    source = _dealt_by_run(raw, "arrived_issues")
    order = bronze.runs_by_load_time(raw, newest=False)
    for run in order:
        bronze.append_bronze(source.where(F.col("run_id") == run), path, [run])
    try:
        bronze.append_bronze(source.where(F.col("run_id") == order[0]), path, [order[0]])
    except bronze.RunAlreadyLoaded:
        pass
    else:
        raise AssertionError("a reused run id was accepted")
    return bronze.scan_bronze(spark, path, raw.schema).select("_row_id", "run_id", "id", "updated_at")


def recent_bronze_runs(spark: SparkSession, root: str) -> DataFrame:
    """All history of the three most recently loaded runs, lineage intact."""
    raw = github.issues(spark, root)
    runs = bronze.runs_by_load_time(raw, 3)
    return raw.where(F.col("run_id").isin(runs)).select("_row_id", "run_id", "_extracted_at", "_loaded_at", "id", "updated_at", "state")


def archive_prefix(spark: SparkSession, root: str) -> DataFrame:
    """Envelope rows of one archive prefix and date range, bad lines kept aside."""
    lines = read_table(spark, root, "archive_lines")
    return archive.envelopes(lines, POKEMON_SOURCE, POKEMON_ENDPOINT, dates=("2025-03-01", "2025-04-30"))


def _valid_lines(spark: SparkSession, root: str, source: str, endpoint: str) -> DataFrame:
    env = archive.envelopes(read_table(spark, root, "archive_lines"), source, endpoint)
    return env.where("is_valid").select("path", "line_no", "run_id", F.col("record").alias("line"))


POKEMON_COLUMNS = {
    "id": "bigint", "name": "string", "base_experience": "bigint", "base_xp": "bigint", "height": "bigint", "weight": "string",
    "is_default": "boolean", "types": "string", "abilities": "string", "run_id": "string", "_extracted_at": "timestamp",
}


def _declared(df: DataFrame, columns: dict[str, str]) -> list[Column]:
    """Columns in their declared types, whatever the data brought; absent ones are NULL."""
    return [(F.col(c).try_cast(kind) if c in df.columns else F.lit(None).cast(kind)).alias(c) for c, kind in columns.items()]


def pokemon_records(spark: SparkSession, root: str) -> DataFrame:
    """Schemaless pokemon records as one table whose schema fits every run.

    The schema is inferred from all records, but a column declared as text keeps
    the JSON text as written even when every value of it is a number."""
    lines = _valid_lines(spark, root, POKEMON_SOURCE, POKEMON_ENDPOINT).drop("run_id")
    schema = T.StructType([
        T.StructField(f.name, T.StringType() if POKEMON_COLUMNS.get(f.name) in ("string", "timestamp") else f.dataType)
        for f in records.infer_schema(lines).fields])
    typed = records.load_records(lines, schema, keep=["path", "line_no"]) if schema.fields else lines
    if "_extracted_at" in typed.columns:
        typed = typed.withColumn("_extracted_at", parse_iso_instant("_extracted_at"))
    return typed.select("path", "line_no", *_declared(typed, POKEMON_COLUMNS))


EVOLVE_COLUMNS = {
    "run_id": "string", "id": "bigint", "base_experience": "bigint", "base_xp": "bigint", "weight": "bigint", "weight__raw": "string", "is_default": "boolean",
}


def evolve_append(
    spark: SparkSession,
    name: str,
    location: str,
    run_lines: DataFrame,
    run_id: str,
    schema: T.StructType | None = None,
    later: Sequence[T.StructType] = (),
) -> None:
    """Append one run of JSON records to a Bronze table whose schema grows.

    New fields become new columns (added before the append; earlier rows
    read NULL).  The first type of a column wins: a value that does not
    convert without loss is NULL there and kept as text in ``{column}__raw``.
    Earlier partitions are never rewritten; a reused run id is refused.
    """
    if run_id in bronze.loaded_runs(spark, location):
        raise bronze.RunAlreadyLoaded(run_id)
    exists = spark.catalog.tableExists(name)
    table_types = {f.name: f.dataType for f in spark.table(name).schema.fields} if exists else {}
    # A field NULL throughout this run takes the table's type, else the type
    # it has in a later run, else string.
    known = T.StructType([T.StructField(n, t) for n, t in table_types.items()])
    schema = records.settle_nulls(schema or records.infer_schemas(run_lines).get((), T.StructType([])), [known, *later])
    as_text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    parsed = run_lines.select(
        "path", "line_no", F.from_json("line", schema).alias("v"), F.from_json("line", as_text).alias("t")
    )
    cols, added = [F.col("path"), F.col("line_no")], []
    for f in schema.fields:
        if f.name == "run_id":
            continue
        text = F.col(f"t.`{f.name}`")
        target = table_types.get(f.name, f.dataType)
        if f.name not in table_types:
            added.append((f.name, target))
        if target == f.dataType:
            cols.append(F.col(f"v.`{f.name}`").alias(f.name))
        elif isinstance(target, T.StringType):
            cols.append(text.alias(f.name))
        else:
            typed = text.try_cast(target)
            ok = records.lossless(text, typed)
            raw_name = f"{f.name}__raw"
            cols.append(F.when(ok, typed).alias(f.name))
            cols.append(F.when(text.isNotNull() & ~ok, text).alias(raw_name))
            if raw_name not in table_types:
                added.append((raw_name, T.StringType()))
    if not exists:
        fields = [T.StructField("path", T.StringType()), T.StructField("line_no", T.LongType())]
        fields += [T.StructField(n, t) for n, t in added] + [T.StructField("run_id", T.StringType())]
        bronze.register_table(spark, name, location, T.StructType(fields))
    elif added:
        spec = ", ".join(f"`{n}` {t.simpleString()}" for n, t in added)
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({spec})")
    out = parsed.select(*cols)
    table_cols = [f.name for f in spark.table(name).schema.fields if f.name != "run_id"]
    present = set(out.columns)
    row = out.select(*[F.col(c) if c in present else F.lit(None).alias(c) for c in table_cols], F.lit(run_id).alias("run_id"))
    row.write.insertInto(name)


def pokemon_evolving_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Pokemon runs appended in extraction order to one Bronze table whose
    schema gains, keeps apart renamed, and refuses to retype fields."""
    lines = _valid_lines(spark, root, POKEMON_SOURCE, POKEMON_ENDPOINT)
    extracted = F.get_json_object("line", "$._extracted_at")
    order = lines.groupBy("run_id").agg(F.min(parse_iso_instant(extracted)).alias("t")).orderBy("t", "run_id").collect()
    name = table_name("bronze_pokemon")
    location = job_dir(spark, "bronze_pokemon")
    schemas = records.infer_schemas(lines, ["run_id"])
    ordered = [schemas[(r.run_id,)] for r in order]
    source = _dealt_by_run(lines, "arrived_pokemon")
    for i, r in enumerate(order):
        run_lines = source.where(F.col("run_id") == r.run_id).drop("run_id")
        evolve_append(spark, name, location, run_lines, r.run_id, ordered[i], ordered[i + 1:])
    table = spark.table(name) if order else lines
    return table.select("path", "line_no", *_declared(table, EVOLVE_COLUMNS))


def replay_run(history_df: DataFrame, source_run: str, new_run: str, loaded_at: str) -> DataFrame:
    """A run archived, read back and reloaded under a new run id: same payload
    and extraction time, a new load time and new row ids.  Nothing is deleted."""
    spark, source = history_df.sparkSession, history_df.where(F.col("run_id") == source_run)
    payload = [c for c in source.columns if c not in LINEAGE_COLUMNS]
    base = job_dir(spark, "replayed_archive")
    archive.write_archive(source, base, ISSUE_SOURCE, ISSUE_ENDPOINT, payload)
    lines = archive.read_archive_files(spark, base, ISSUE_SOURCE, ISSUE_ENDPOINT, [source_run])
    rows = archived_records(lines, payload_schema(source, payload))
    rows = rows.select(*payload, F.lit(new_run).alias("run_id"), "_extracted_at", F.lit(loaded_at).cast("timestamp").alias("_loaded_at"))
    stamped = lineage.stamp_lineage(rows, None, F.lit(ISSUE_SOURCE), F.lit(ISSUE_ENDPOINT), payload)
    return stamped.select(*history_df.columns)


def archive_replay(spark: SparkSession, root: str) -> DataFrame:
    """Reload archived issue runs into Bronze under new run ids, quarantining
    unreadable lines; replaying the same selection again is refused."""
    env = archive.envelopes(read_table(spark, root, "archive_lines"), ISSUE_SOURCE, ISSUE_ENDPOINT)
    work = job_dir(spark, "archive_replay")
    env.where(~F.col("is_valid")).select("path", "line_no").write.parquet(f"{work}/quarantine")
    valid = env.where("is_valid")
    schema = payload_schema(github.issues(spark, root), github.ISSUE_PAYLOAD)
    full = T.StructType(schema.fields + [T.StructField("_extracted_at", T.StringType())])
    parsed = valid.select(
        "path", "line_no",
        F.col("run_id").alias("source_run_id"),
        F.concat(F.lit("replay-"), F.col("run_id")).alias("new_run_id"),
        "record",
        F.from_json("record", full, archive.JSON_OPTIONS).alias("r"),
    )
    rows = parsed.select(
        *[F.col(f"r.`{f.name}`").alias(f.name) for f in schema.fields],
        F.col("new_run_id").alias("run_id"),
        archive.archived_instant(F.col("r._extracted_at")).alias("_extracted_at"),
        F.lit(_now()).cast("timestamp").alias("_loaded_at"),
    )
    stamped = lineage.stamp_lineage(rows, None, ISSUE_SOURCE, ISSUE_ENDPOINT, github.ISSUE_PAYLOAD)
    new_runs = [r.new_run_id for r in parsed.select("new_run_id").distinct().collect()]
    bronze.append_bronze(stamped, f"{work}/bronze", new_runs)
    try:
        bronze.append_bronze(stamped, f"{work}/bronze", new_runs)
    except bronze.RunAlreadyLoaded:
        pass
    else:
        raise AssertionError("a second replay of the same runs was accepted")
    return parsed.select(
        "path", "line_no", "source_run_id", "new_run_id",
        F.col("r.id").alias("id"),
        archive.archived_instant(F.get_json_object("record", "$.updated_at")).alias("updated_at"),
        archive.archived_instant(F.col("r._extracted_at")).alias("_extracted_at"),
    )


def stamped_archive_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every non-empty archive line stamped as one extraction of a new run."""
    lines = read_table(spark, root, "archive_lines").where(F.length("line") > 0)
    run = lineage.Run("stamp-run-1", datetime(2025, 7, 1, 0, 0), datetime(2025, 7, 1, 0, 5))
    src = F.split("path", "/").getItem(0)
    res = F.split("path", "/").getItem(1)
    out = lineage.stamp_lineage(lines, run, src, res, ["path", "line_no", "line"])
    return out.select("path", "line_no", "run_id", "_extracted_at", "_loaded_at", "_source", "_resource", "_load_id", "_row_id")


def recovered_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Bronze files made queryable again after the catalog entry is lost,
    recovered twice to show it is repeatable."""
    raw = github.issues(spark, root)
    location = job_dir(spark, "bronze_recover")
    raw.hint("rebalance", "run_id").write.partitionBy("run_id").parquet(location)
    name = table_name("raw_issues_recovered")
    schema = T.StructType([f for f in raw.schema.fields if f.name != "run_id"] + [T.StructField("run_id", T.StringType())])
    bronze.register_table(spark, name, location, schema)
    spark.sql(f"DROP TABLE {name}")
    bronze.recover_table(spark, name, location, schema)
    out = bronze.recover_table(spark, name, location, schema)
    return out.select("_row_id", "run_id", "id", "updated_at")


def _bronze_table(spark: SparkSession, root: str, label: str) -> str:
    raw = github.issues(spark, root)
    name = table_name(label)
    raw.hint("rebalance", "run_id").write.partitionBy("run_id").option("path", job_dir(spark, label)).saveAsTable(name)
    return name


def issue_export(spark: SparkSession, root: str) -> DataFrame:
    """Export every issues run as flat files with labels as a child table, export
    the newest run once more, and read the parent table back.

    ``labels_count`` counts the label rows found in the exported child table; it is
    NULL where the issue has no label list.
    """
    raw = github.issues(spark, root)
    reactions = [F.col(f"reactions.{f.name}").alias(f"reactions__{f.name}") for f in raw.schema["reactions"].dataType.fields]
    before, after = raw.columns[:raw.columns.index("labels")], raw.columns[raw.columns.index("reactions") + 1:]
    parent = raw.select(*before, F.array_size("labels").cast("bigint").alias("labels_count"), *reactions, *after)
    child = staging.normalize_nested(raw.select("labels", F.struct("_row_id", "run_id").alias("_parent")), "labels", "_parent")
    child = child.select("_parent_id.run_id", F.col("_parent_id._row_id").alias("_parent_id"), "_list_idx", "name", "color")
    work = job_dir(spark, "issue_export")
    newest = F.col("run_id").isin(bronze.runs_by_load_time(raw, 1))
    for table, path in (parent, f"{work}/issues"), (child, f"{work}/issue_labels"):
        warehouse.export_files(table, path)
        warehouse.export_files(table.where(newest), path)
    issues = warehouse.read_exported(spark, f"{work}/issues", parent.schema)
    labels = warehouse.read_exported(spark, f"{work}/issue_labels", child.schema)
    counts = labels.groupBy(F.col("_parent_id").alias("_row_id")).agg(F.count(F.lit(1)).alias("_found"))
    found = F.when(F.col("labels_count").isNotNull(), F.coalesce("_found", F.lit(0)))
    return issues.join(counts, "_row_id", "left").withColumn("labels_count", found).select(*parent.columns)


def staging_view(spark: SparkSession, root: str) -> DataFrame:
    """The issues staging model stored as a view over the Bronze table."""
    name = _bronze_table(spark, root, "raw_issues_tbl")
    sql = f"SELECT _row_id, run_id, id AS issue_id, concat(cast(id AS string), '|', run_id) AS row_key FROM {name}"
    materialize_view(spark, "stg_github_issues", sql)
    return materialize_view(spark, "stg_github_issues", sql)


def events_per_repo_table(spark: SparkSession, root: str) -> DataFrame:
    """A model stored as a table twice; the second run replaces the first."""
    model = github.issue_events(spark, root).groupBy("repo_id").agg(F.count_distinct("event_id").alias("events"))
    name = table_name("mart_repo_events")
    location = job_dir(spark, "mart_repo_events")
    materialize_table(model, name, location)
    return materialize_table(model, name, location)


ISSUE_CONTRACT = [
    ("issue_id", "id", "bigint"),
    ("repository", "repo", "string"),
    ("issue_number", "number", "bigint"),
    ("status", "lower(regexp_replace(state, '^\\\\s+|\\\\s+$', ''))", "string"),
    ("last_updated", "updated_at", "timestamp"),
]


def published_issues(spark: SparkSession, root: str) -> DataFrame:
    """Current issues exposed under stable consumer names and types."""
    cur = github.current_issues(github.issues(spark, root), ["repo", "number", "state", "updated_at"])
    name = table_name("gold_issues_current")
    cur.write.option("path", job_dir(spark, "gold_issues_current")).saveAsTable(name)
    return publish(spark, "pub_issues", name, ISSUE_CONTRACT)



# -- reference SQL (DuckDB) ---------------------------------------------------

ISSUE_EXPORT_SQL = """
    SELECT _row_id, run_id, _load_id, _source, _resource, _extracted_at, _loaded_at, id, repo_id, repo, number, title, state,
           author, user_login, len(labels) AS labels_count, reactions.total_count AS reactions__total_count,
           reactions.plus_one AS reactions__plus_one, reactions.heart AS reactions__heart, comments, created_at, updated_at,
           closed_at, body, milestone
    FROM raw_issues
"""
