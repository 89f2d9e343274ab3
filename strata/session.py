"""Session helpers: where jobs keep the files they write, and table reads."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Written tables, archives and stream checkpoints go below it, so every
    executor sees them and a lost executor loses nothing.  Only a local
    session without the setting gets a folder of its own (as in tests).
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
        root = tempfile.mkdtemp(prefix="strata-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def job_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of one job under the shared root."""
    return f"{shared_root(spark)}/strata/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write an intermediate table below the shared root once and read it back."""
    path = job_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_name(label: str) -> str:
    """A catalog name unique to this run of a job."""
    return f"{label}_{uuid.uuid4().hex[:10]}"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table ``{root}/{name}.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Give CPU-heavy per-row work at least one partition per core.

    A small input read as a few file splits would leave most cores idle; a
    large one already has more splits than cores and is left alone, so no
    shuffle is added at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
