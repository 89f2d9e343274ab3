"""Handing loads to an external SQL warehouse: appended over JDBC, or exported as
flat files for its bulk loader."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.sources.archive import JSON_OPTIONS, MAX_RECORDS_PER_FILE


def flat_for_jdbc(df: DataFrame) -> DataFrame:
    """Nested columns become JSON text, since JDBC tables hold scalars."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.ArrayType, T.StructType, T.MapType)):
            cols.append(F.to_json(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def write_warehouse(
    df: DataFrame,
    url: str,
    table: str,
    options: Mapping[str, str] | None = None,
    partitions: int = 8,
    batch_size: int = 10_000,
) -> None:
    """Append a load in parallel batches: ``partitions`` concurrent
    connections, each inserting ``batch_size`` rows per round trip."""
    (
        flat_for_jdbc(df)
        .repartition(partitions)
        .write.format("jdbc")
        .mode("append")
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", batch_size)
        .option("numPartitions", partitions)
        .options(**dict(options or {}))
        .save()
    )


def _refuse_nested(df: DataFrame) -> None:
    nested = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.ArrayType, T.StructType, T.MapType))]
    if nested:
        raise ValueError(f"flat files cannot hold nested columns: {nested}")


def export_files(df: DataFrame, path: str, run: str = "run_id") -> None:
    """Write a flat table as gzip JSON lines, one ``load=`` folder per run.

    Every bulk loader reads JSON lines, which keep NULL apart from empty text and
    any character as it is; times are UTC text with microseconds.  The run id
    also stays in the lines.  A run exported again replaces its own folder, and
    other runs' folders are not touched.
    """
    _refuse_nested(df)
    (
        df.withColumn("load", F.col(run))
        .hint("rebalance", "load")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .options(compression="gzip", **JSON_OPTIONS)
        .partitionBy("load")
        .json(path)
    )


def read_exported(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read exported files back with their declared types."""
    return spark.read.schema(schema).options(mode="FAILFAST", **JSON_OPTIONS).json(path)
