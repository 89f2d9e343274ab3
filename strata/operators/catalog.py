"""Lake metadata: newest metadata file per table, registration audit and
re-registration, computed over a whole object-store listing at once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A metadata file name starts with a numeric version and a dash.
METADATA_SUFFIX = ".metadata.json"
VERSION_PREFIX = r"^([0-9]+)-"
SCHEME = "s3://"


def latest_version(listing: DataFrame) -> DataFrame:
    """Per table, the metadata file with the highest numeric version.

    Candidates end in ``.metadata.json`` and their last path segment starts
    with digits and a dash; ``00010`` equals 10 and beats 9.  Ties go to the
    smallest path; the ``s3://`` scheme is added when missing.  Tables
    without a candidate give no row.
    """
    name = F.regexp_extract("path", r"([^/]*)$", 1)
    digits = F.regexp_extract(name, VERSION_PREFIX, 1)
    cands = listing.select(
        "table_name",
        "path",
        F.when(name.endswith(METADATA_SUFFIX) & (digits != ""), digits.try_cast("decimal(38,0)")).alias("version"),
    ).where(F.col("version").isNotNull())
    best = F.min_by(F.struct("path", "version"), F.struct(-F.col("version"), F.col("path")))
    out = cands.groupBy("table_name").agg(best.alias("b"))
    location = F.when(F.col("b.path").startswith(SCHEME), F.col("b.path")).otherwise(F.concat(F.lit(SCHEME), F.col("b.path")))
    return out.select("table_name", F.col("b.version").cast("bigint").alias("version"), location.alias("location"))


def audit_registrations(listing: DataFrame, catalog: DataFrame) -> DataFrame:
    """Label every table ``current``, ``stale``, ``unregistered`` or ``no_metadata``.

    One row per table in the listing or the catalog.  A registration matches
    when it equals the newest location, ignoring one trailing slash.
    """
    latest = latest_version(listing)
    names = listing.select("table_name").unionByName(catalog.select("table_name")).distinct()
    cat = catalog.select("table_name", F.col("metadata_location").alias("catalog_location"))
    out = names.join(latest, "table_name", "left").join(cat, "table_name", "left")
    registered = F.regexp_replace("catalog_location", "/$", "")
    status = (
        F.when(F.col("location").isNull(), F.lit("no_metadata"))
        .when(F.col("catalog_location").isNull(), F.lit("unregistered"))
        .when(registered == F.col("location"), F.lit("current"))
        .otherwise(F.lit("stale"))
    )
    return out.select(
        "table_name",
        F.col("location").alias("latest_location"),
        F.col("version").alias("latest_version"),
        "catalog_location",
        status.alias("status"),
    )


def reregister(listing: DataFrame, catalog: DataFrame, now) -> tuple[DataFrame, DataFrame]:
    """Point every table with a candidate at its newest metadata file.

    Returns ``(new catalog, actions)``: the catalog to store (entries without
    a candidate unchanged) and, per table with a candidate, the resulting
    location and ``none``, ``updated`` or ``registered``.  Running it on its
    own output gives ``none`` everywhere.
    """
    latest = latest_version(listing)
    cat = catalog.select("table_name", "metadata_location", "registered_at")
    joined = latest.join(cat, "table_name", "full_outer")
    registered = F.regexp_replace("metadata_location", "/$", "")
    action = (
        F.when(F.col("location").isNull(), F.lit(None))
        .when(F.col("metadata_location").isNull(), F.lit("registered"))
        .when(registered == F.col("location"), F.lit("none"))
        .otherwise(F.lit("updated"))
    )
    staged = joined.withColumn("action", action)
    changed = F.col("action").isin("registered", "updated")
    new_catalog = staged.select(
        "table_name",
        F.coalesce("location", "metadata_location").alias("metadata_location"),
        F.when(changed, F.lit(now).cast("timestamp")).otherwise(F.col("registered_at")).alias("registered_at"),
    )
    actions = staged.where(F.col("location").isNotNull()).select(
        "table_name",
        F.coalesce("location", "metadata_location").alias("metadata_location"),
        "action",
    )
    return new_catalog, actions
