"""The immutable JSONL archive.

Layout: ``{root}/{source}/{endpoint}/[{variant}/]dt=YYYY-MM-DD/run_id={run}/``
holding gzip JSON lines.  A run folder is written once and counts only once
it holds a completion marker.  Each line is one record with ``run_id`` and
``_extracted_at`` (ISO-8601 UTC text with microseconds); NULL fields are
written as ``null``.
"""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.text import parse_iso_instant, utc_date
from strata.sources import fs

JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
# gzip files do not split, so cap them in records.
MAX_RECORDS_PER_FILE = 500_000


class ArchiveExists(RuntimeError):
    """A run folder of the archive is written once and never replaced."""


def endpoint_dir(root: str, source: str, endpoint: str, variant: str | None = None) -> str:
    parts = [root.rstrip("/"), source, endpoint] + ([variant] if variant else [])
    return "/".join(parts)


def iso_text(ts: Column) -> Column:
    """An instant as ISO-8601 UTC text with microseconds and a Z."""
    return F.date_format(F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts.cast("timestamp_ntz")), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")


def to_lines(df: DataFrame, payload: Sequence[str]) -> DataFrame:
    """Records as JSON lines with ``run_id`` and ``_extracted_at`` text, plus
    the ``dt`` and ``run_id`` of their folder."""
    record = F.struct(*[F.col(c) for c in payload], F.col("run_id"), iso_text(F.col("_extracted_at")).alias("_extracted_at"))
    return df.select(
        utc_date("_extracted_at").alias("dt"),
        F.col("run_id"),
        F.to_json(record, JSON_OPTIONS).alias("value"),
    )


def run_dirs(spark: SparkSession, base: str) -> dict[str, str]:
    """``run_id -> folder`` for every run folder under an endpoint folder."""
    out = {}
    for dt in fs.list_dirs(spark, base):
        if not dt.startswith("dt="):
            continue
        for run in fs.list_dirs(spark, f"{base}/{dt}"):
            if run.startswith("run_id="):
                out[unquote(run[len("run_id="):])] = f"{base}/{dt}/{run}"
    return out


def write_archive(
    df: DataFrame,
    root: str,
    source: str,
    endpoint: str,
    payload: Sequence[str],
    variant: str | None = None,
) -> list[str]:
    """Write each run of ``df`` once as gzip JSON lines, then mark it complete.

    ``df`` holds payload columns plus ``run_id`` and ``_extracted_at``.  All
    runs go out in one job partitioned by ``dt`` and ``run_id``; a run whose
    folder already exists is refused before anything is written.  Returns the
    run ids written.
    """
    spark = df.sparkSession
    base = endpoint_dir(root, source, endpoint, variant)
    runs = [r.run_id for r in df.select("run_id").distinct().collect()]
    present = run_dirs(spark, base)
    clash = sorted(set(runs) & set(present))
    if clash:
        raise ArchiveExists(f"archive run folders already exist: {clash[:5]}")
    lines = to_lines(df, payload)
    (
        lines.hint("rebalance", "dt", "run_id")
        .write.mode("append")
        .option("compression", "gzip")
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .partitionBy("dt", "run_id")
        .text(base)
    )
    written = run_dirs(spark, base)
    for run in runs:
        fs.mark_complete(spark, written[run])
    return runs


def read_archive_files(
    spark: SparkSession,
    root: str,
    source: str,
    endpoint: str,
    run_ids: Sequence[str] | None = None,
    variant: str | None = None,
) -> DataFrame:
    """Lines of the complete run folders of an endpoint: ``path, line``.

    Only folders holding a completion marker are read; ``run_ids`` narrows
    the folders listed, so other runs are never opened.
    """
    base = endpoint_dir(root, source, endpoint, variant)
    dirs = run_dirs(spark, base)
    wanted = [d for r, d in sorted(dirs.items()) if (run_ids is None or r in run_ids) and fs.is_complete(spark, d)]
    if not wanted:
        return spark.createDataFrame([], "path string, line string")
    text = spark.read.text(wanted)
    return text.select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("line"))


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Each ``(path, line_no)`` once: a retried write repeats a line."""
    return lines.groupBy("path", "line_no").agg(F.min("line").alias("line"))


def is_json_object(line: Column) -> Column:
    """The line parses as exactly one JSON object.

    The parser stops behind the first value.  Inside an array and inside an object
    it must read on to the end, so text behind the record is found.
    """
    one = F.try_parse_json(F.concat(F.lit("["), line, F.lit("]")))
    whole = F.try_parse_json(F.concat(F.lit('{"_":'), line, F.lit("}"))).isNotNull()
    kind = F.schema_of_variant(F.try_variant_get(one, "$[0]", "variant"))
    return F.coalesce(kind.startswith("OBJECT") & F.try_variant_get(one, "$[1]", "variant").isNull() & whole, F.lit(False))


def envelopes(
    lines: DataFrame,
    source: str,
    endpoint: str,
    dates: tuple[str, str] | None = None,
    run_ids: Sequence[str] | None = None,
) -> DataFrame:
    """Archive lines of one prefix as envelope rows.

    Gives ``path, line_no, dt, run_id, is_valid, record``: ``dt`` and
    ``run_id`` (text, never a number) come from the path; ``record`` is the
    line when it is one JSON object, else NULL, and bad lines keep their
    place.  Dates are inclusive.
    """
    prefix = f"{source}/{endpoint}/"
    sel = lines.where(F.col("path").startswith(prefix))
    dt = F.regexp_extract("path", r"/dt=([^/]+)/", 1).try_cast("date")
    run = F.regexp_extract("path", r"/run_id=([^/]+)/", 1)
    out = distinct_lines(sel).select("path", "line_no", dt.alias("dt"), run.alias("run_id"), "line")
    if dates is not None:
        out = out.where(F.col("dt").between(F.lit(dates[0]).cast("date"), F.lit(dates[1]).cast("date")))
    if run_ids is not None:
        out = out.where(F.col("run_id").isin(list(run_ids)))
    valid = is_json_object(F.col("line"))
    return out.select(
        "path", "line_no", "dt", "run_id", valid.alias("is_valid"), F.when(valid, F.col("line")).alias("record")
    )


def archived_instant(text: Column) -> Column:
    """ISO-8601 UTC text of the archive (microseconds, Z) as an instant."""
    return parse_iso_instant(text)
