"""Mixing sources to target weights by Poisson replication.

Each document is repeated a random number of times.  The number follows a
Poisson distribution whose mean is the rate at which its source must be repeated
to reach its target weight.  It is found by inverting the distribution at a hash
of the document, so every run and every retried task gives the same corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.common import row_hash, saved

#: The sources' tables of odds are broadcast up to this many numbers in all, 8 MB.
BROADCAST_ODDS = 1_000_000
SALTS = 64


def poisson_steps(mean: float) -> tuple[int, list[float]]:
    """A count that is practically never undercut, and P(count <= k) from there on,
    until what is left is below 2^-53.

    The number of repeats at a uniform draw u is the first number plus the number
    of steps below u.  The table grows with the square root of the mean.
    """
    if not mean > 0:
        return 0, []
    first = k = max(0, int(mean - 12 * math.sqrt(mean) - 40))
    steps, total = [], 0.0
    while total < 1 - 2**-53 and k <= mean + 12 * math.sqrt(mean) + 40:
        total += math.exp(k * math.log(mean) - mean - math.lgamma(k + 1))
        steps.append(total)
        k += 1
    return first, steps


def source_rates(docs: DataFrame, weights: dict[str, float] | None = None, power: float = 0.5) -> DataFrame:
    """Return (source, bytes, rate): how often to repeat each source's documents.

    The rates keep the corpus at its size in bytes and give each source its
    share of ``weights`` (a source not named gets none).  Without weights, a
    source's weight is its size to the given power, which lifts small sources.
    NULL counts as one source.
    """
    sizes = docs.groupBy("source").agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0))).cast("double").alias("bytes"))
    if weights is None:
        weighted = sizes.withColumn("weight", F.pow("bytes", F.lit(power)))
    else:
        given = docs.sparkSession.createDataFrame(list(weights.items()), "name string, weight double")
        weighted = sizes.join(given, F.col("source").eqNullSafe(F.col("name")), "left").drop("name")
    weighted = saved(weighted.na.fill(0.0, ["weight"]), "source-weights")
    total = weighted.agg(F.sum("bytes").alias("all_bytes"), F.sum("weight").alias("all_weight"))
    return weighted.crossJoin(F.broadcast(total)).select(  # one row of totals
        "source", "bytes",
        F.when((F.col("bytes") > 0) & (F.col("all_weight") > 0),
               F.col("all_bytes") * F.col("weight") / F.col("all_weight") / F.col("bytes"))
        .otherwise(F.when(F.col("weight") > 0, 1.0).otherwise(0.0)).alias("rate"))


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, power: float = 0.5, seed: int = 42) -> DataFrame:
    """Repeat documents to the target weights of their sources and shuffle all.

    Returns the columns of ``docs``, plus copy (from 0).  Rows equal in every
    column are repeated equally often.  A source whose texts are all empty or
    NULL keeps each document at rate 1, unless its weight is 0.
    """

    @F.pandas_udf("first int, steps array<double>")
    def poisson(rates: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for part in rates:
            yield pd.DataFrame([poisson_steps(rate) for rate in part], columns=["first", "steps"])

    odds = saved(source_rates(docs, weights, power).select(
        F.col("source").alias("__source"), poisson("rate").alias("__odds")), "source-odds")
    rows = docs.withColumn("__hash", F.xxhash64(F.lit(seed), row_hash(docs)))
    same = F.col("source").eqNullSafe(F.col("__source"))
    numbers = odds.agg(F.sum(F.size("__odds.steps") + 1)).first()[0] or 0
    if numbers <= BROADCAST_ODDS:
        joined = rows.join(F.broadcast(odds), same)
    else:  # a source with very many documents is spread over salted copies of its odds
        salted = odds.withColumn("__salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
        joined = rows.join(salted, same & (F.pmod("__hash", F.lit(SALTS)) == F.col("__salt")))
    draw = (F.shiftrightunsigned("__hash", 11) + 0.5) / F.lit(2.0**53)
    repeats = F.col("__odds.first") + F.size(F.filter("__odds.steps", lambda step: step < draw))
    mixed = joined.where(repeats > 0).withColumn("copy", F.explode(F.sequence(F.lit(0), repeats - 1)))
    place = F.xxhash64("__hash", "copy")
    return (mixed.withColumn("__place", place).repartition("__place").sortWithinPartitions("__place")
            .select(*[c for c in docs.columns if c != "copy"], "copy"))
