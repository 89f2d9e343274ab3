"""Lake catalog audit and recovery over an object-store listing."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import catalog
from strata.session import job_dir, read_table


def listing(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "metadata_files")


def registrations(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "catalog_entries")


def latest_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Newest metadata file per table by numeric version."""
    return catalog.latest_version(listing(spark, root))


def catalog_audit(spark: SparkSession, root: str) -> DataFrame:
    """Audit every table's registration, then re-register stale and
    unregistered ones at their newest metadata (stored as a new catalog
    version); running the re-registration again changes nothing."""
    files, cat = listing(spark, root), registrations(spark, root)
    audit = catalog.audit_registrations(files, cat)
    restored, _ = catalog.reregister(files, cat, datetime(2025, 7, 1))
    restored.write.parquet(job_dir(spark, "catalog_v2"))
    return audit


def restore_and_serve(spark: SparkSession, root: str) -> DataFrame:
    """Re-register every table at its newest metadata and serve the result
    in table order, with the action taken per table."""
    files, cat = listing(spark, root), registrations(spark, root)
    path = job_dir(spark, "catalog_restored")
    restored, actions = catalog.reregister(files, cat, datetime(2025, 7, 1))
    restored.write.parquet(path)
    return actions.select("table_name", "metadata_location", "action").orderBy(F.col("table_name"))


# -- reference SQL (DuckDB) ---------------------------------------------------

_CANDIDATES = """
    SELECT table_name, path, CAST(regexp_extract(regexp_extract(path, '[^/]*$'), '^([0-9]+)-', 1) AS DECIMAL(38, 0)) AS version
    FROM metadata_files
    WHERE ends_with(regexp_extract(path, '[^/]*$'), '.metadata.json')
      AND regexp_matches(regexp_extract(path, '[^/]*$'), '^[0-9]+-')
"""
LATEST_METADATA_SQL = f"""
    SELECT table_name, CAST(version AS BIGINT) AS version,
           CASE WHEN starts_with(path, 's3://') THEN path ELSE 's3://' || path END AS location
    FROM ({_CANDIDATES})
    QUALIFY row_number() OVER (PARTITION BY table_name ORDER BY version DESC, path) = 1
"""
CATALOG_AUDIT_SQL = f"""
    WITH names AS (SELECT table_name FROM metadata_files UNION SELECT table_name FROM catalog_entries),
    l AS ({LATEST_METADATA_SQL})
    SELECT n.table_name, l.location AS latest_location, l.version AS latest_version, c.metadata_location AS catalog_location,
           CASE WHEN l.location IS NULL THEN 'no_metadata'
                WHEN c.metadata_location IS NULL THEN 'unregistered'
                WHEN regexp_replace(c.metadata_location, '/$', '') = l.location THEN 'current'
                ELSE 'stale' END AS status
    FROM names n LEFT JOIN l USING (table_name) LEFT JOIN catalog_entries c USING (table_name)
"""
RESTORE_SQL = f"""
    WITH l AS ({LATEST_METADATA_SQL})
    SELECT l.table_name, l.location AS metadata_location,
           CASE WHEN c.metadata_location IS NULL THEN 'registered'
                WHEN regexp_replace(c.metadata_location, '/$', '') = l.location THEN 'none'
                ELSE 'updated' END AS action
    FROM l LEFT JOIN catalog_entries c USING (table_name)
    ORDER BY l.table_name
"""
