"""User models and their materialisation: SQL and DataFrame programs, views,
tables and published consumer contracts."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession


def sql_model(spark: SparkSession, sql: str, **inputs: DataFrame) -> DataFrame:
    """A user ``SELECT`` (CTEs allowed) over other models named ``{name}``."""
    return spark.sql(sql, **inputs)


def python_model(fn: Callable[..., DataFrame], **inputs: DataFrame) -> DataFrame:
    """A user DataFrame program, for when SQL is a poor fit."""
    return fn(**inputs)


def materialize_view(spark: SparkSession, name: str, sql: str) -> DataFrame:
    """Store a model as a view over real tables; it stays in step with them
    and creating it again replaces it."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {sql}")
    return spark.table(name)


def materialize_table(df: DataFrame, name: str, location: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Store a model as a table that a rerun replaces wholly."""
    writer = df.write.mode("overwrite").format("parquet").option("path", location)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)
    return df.sparkSession.table(name)


def publish(spark: SparkSession, name: str, source: str, contract: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Expose a table under stable consumer names and types.

    ``contract`` lists ``(published name, expression, type)``; the view has
    exactly those columns in that order, whatever columns the source gains.
    """
    cols = ", ".join(f"CAST({expr} AS {typ}) AS `{out}`" for out, expr, typ in contract)
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {cols} FROM {source}")
    return spark.table(name)
