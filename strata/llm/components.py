"""Connected components of a link table, without holding a component in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.common import saved


def _star(edges: DataFrame) -> DataFrame:
    """Hang every neighbour of a node on the smallest node around it.

    ``edges`` holds (u, v) rows; the minimum is a grouped aggregate that is
    joined back, so a node with very many neighbours is never gathered.
    """
    lowest = edges.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return edges.join(lowest, "u")


def components(links: DataFrame) -> DataFrame:
    """Return (node, root) for every node of the links (a, b).

    ``root`` is the smallest node reachable.  Large-star and small-star steps
    alternate until the edges no longer change; each round halves the depth of
    the remaining trees, and each is written to the shared folder.
    """
    edges = saved(
        links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(),
        "component-edges",
    )
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _star(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        hung = _star(large)
        small = (
            hung.select(F.col("v").alias("u"), F.col("m").alias("v"))
            .unionByName(hung.select("u", F.col("m").alias("v")))
            .where("u <> v")
            .distinct()
        )
        edges = saved(small, "component-edges")
        mark = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if mark == before:
            break
        before = mark
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    )
