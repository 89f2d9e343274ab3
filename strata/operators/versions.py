"""Tables kept in numbered versions, so that readers never see an unfinished or faulty one."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from strata.operators.quality import check_grain
from strata.sources import fs

MANIFEST = "version.json"


@dataclass(frozen=True)
class Version:
    """One published version: the folders that hold it and the load time it reaches."""

    number: int
    folders: list[str]
    loaded_before: str | None

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(*self.folders)


def newest_version(spark: SparkSession, table: str, most: int | None = None) -> Version | None:
    """The newest published version of a table, numbered ``most`` at most."""
    numbers = [int(d.removeprefix("v=")) for d in fs.list_dirs(spark, table) if d.startswith("v=")]
    for number in sorted(numbers, reverse=True):
        folder = f"{table}/v={number:08d}"
        if (most is None or number <= most) and fs.is_complete(spark, folder):
            return Version(**json.loads(fs.read_small_text(spark, f"{folder}/{MANIFEST}")))
    return None


def publish_version(
    spark: SparkSession,
    table: str,
    number: int,
    build: Callable[[Version | None], DataFrame],
    keys: Sequence[str],
    loaded_before: str | None = None,
    append: bool = False,
) -> Version | None:
    """Build and publish one version of a table and return what readers now see.

    ``build`` gets the version before, if any, and returns the new rows: the whole table,
    or with ``append`` only those to add, whose files then join the earlier ones.  The
    version counts only once its ``keys`` are found unique and free of NULLs; until then
    readers keep the one before.  A published version is never built again, and every
    attempt writes to a folder of its own, so a stopped job can simply be rerun.
    """
    before = newest_version(spark, table, number)
    if before and before.number == number:
        return before
    data = f"{table}/data/{number:08d}-{uuid.uuid4().hex[:12]}"
    build(before).write.parquet(data)
    version = Version(number, [*(before.folders if append and before else []), data], loaded_before)
    if not check_grain(version.read(spark), keys).isEmpty():
        return before
    folder = f"{table}/v={number:08d}"
    fs.write_small_text(spark, f"{folder}/{MANIFEST}", json.dumps(asdict(version)))
    fs.mark_complete(spark, folder)
    return version
