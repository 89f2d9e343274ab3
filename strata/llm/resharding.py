"""Resharding that moves the fewest bytes.

A table's files are its old shards.  Given their sizes and the capacities of the
new shards, a minimum-cost flow decides how many bytes go from each old shard to
each new one; staying costs nothing, moving costs one per byte.  The flows are
carried out as contiguous blocks of rows, so a row's new place follows from its
file and row number alone, and no text is shuffled.  Only shards that gain or
lose rows are written.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import job_dir

#: Blocks whose sizes the driver plans with, over all files.
BLOCKS = 16_384


def cheapest_flow(supply: list[int], capacity: list[int]) -> dict[tuple[int, int], int]:
    """Ship all supply within the capacities at the lowest cost.

    Node i of the supply stays at node i of the capacities for nothing; any other
    way costs one per unit.  Flow is sent along cheapest paths, which may send
    back earlier flow.  Needs sum(supply) <= sum(capacity).
    """
    flow: dict[tuple[int, int], int] = defaultdict(int)
    room = list(capacity)
    for source, amount in enumerate(supply):
        while amount:
            # Cheapest path from the source to a shard with room, by relaxation.
            cost_old, cost_new = {source: 0}, {}
            from_old, from_new, changed = {}, {}, True
            while changed:
                changed = False
                for i, base in list(cost_old.items()):
                    for j in range(len(capacity)):
                        if base + (i != j) < cost_new.get(j, 1 << 60):
                            cost_new[j], from_new[j], changed = base + (i != j), i, True
                for (i, j), sent in flow.items():
                    if sent and j in cost_new and cost_new[j] - (i != j) < cost_old.get(i, 1 << 60):
                        cost_old[i], from_old[i], changed = cost_new[j] - (i != j), j, True
            end = min((j for j in cost_new if room[j]), key=lambda j: (cost_new[j], j))
            path, j, most = [], end, min(amount, room[end])
            while True:
                i = from_new[j]
                path.append((i, j, 1))
                if i == source:
                    break
                j = from_old[i]
                path.append((i, j, -1))
                most = min(most, flow[i, j])
            for i, j, sign in path:
                flow[i, j] += sign * most
            room[end] -= most
            amount -= most
    return {edge: sent for edge, sent in flow.items() if sent}


@dataclass(frozen=True)
class Range:
    """Rows first to stop - 1 of a file's block, and where they go."""

    file: str
    block: int
    first: int
    stop: int
    shard: int
    slot: int


def plan_ranges(blocks: list[tuple[str, int, int, int, int]], shards: int) -> list[Range]:
    """Turn block sizes into row ranges with a shard and a first slot each.

    ``blocks`` holds (file, block, first row, rows, bytes).  File number i, in name
    order, is old shard i.  Files beyond the new number of shards are given up
    and count as one old shard together, as all their bytes have to move.
    """
    names = {name: min(at, shards) for at, name in enumerate(sorted({b[0] for b in blocks}))}
    supply = [0] * (shards + 1)
    for name, _, _, _, size in blocks:
        supply[names[name]] += size
    total = sum(supply)
    capacity = [total * (j + 1) // shards - total * j // shards for j in range(shards)]
    orders = defaultdict(list)
    for (old, new), sent in sorted(cheapest_flow(supply, capacity).items(), key=lambda x: (x[0][0], x[0][0] != x[0][1], x[0][1])):
        orders[old].append([new, sent])
    ranges, slots = [], [0] * shards

    def put(name, block, first, stop, shard):
        if stop > first:
            ranges.append(Range(name, block, first, stop, shard, slots[shard]))
            slots[shard] += stop - first

    for name, block, first, rows, size in sorted(blocks):
        waiting, at, left = orders[names[name]], first, size
        while waiting and len(waiting) > 1 and waiting[0][1] <= left:  # the order ends within this block
            shard, part = waiting.pop(0)
            stop = min(first + rows, at + round((first + rows - at) * part / max(left, 1)))
            put(name, block, at, stop, shard)
            at, left = stop, left - part
        if waiting:
            waiting[0][1] -= left
        put(name, block, at, first + rows, waiting[0][0] if waiting else names[name] % shards)
    return ranges


def reshard(docs: DataFrame, shards: int = 24, row_bytes: int = 8) -> DataFrame:
    """Spread a table of documents over shards of near equal size and write them.

    ``docs`` is read straight from Parquet files.  A document weighs its text's
    UTF-8 bytes plus ``row_bytes``; NULL text has none.  Shards differ by a few
    documents at most; one larger than a shard's share leaves others short.  Returns the columns of
    ``docs`` as read back from the new files, with shard (from 0), slot (its
    gapless place in the shard) and moved (whether it left its old shard).  A
    column of such a name in ``docs`` is replaced.
    """
    spark = docs.sparkSession
    columns = [c for c in docs.columns if c not in ("shard", "slot", "moved")]
    placed = docs.select(*columns, F.col("_metadata.file_path").alias("__file"), F.col("_metadata.row_index").alias("__row"))
    counts = placed.groupBy("__file").agg((F.max("__row") + 1).alias("n"))
    files = {r["__file"]: r.n for r in counts.collect()}  # one row a file
    if not files:
        return docs.select(*columns, F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"), F.lit(False).alias("moved"))
    each = max(1, BLOCKS // len(files))
    sizes = spark.createDataFrame([(f, max(1, -(-n // each))) for f, n in files.items()], "__file string, __rows long")
    placed = placed.join(F.broadcast(sizes), "__file").withColumn("__block", F.floor(F.col("__row") / F.col("__rows")).cast("int"))
    weight = F.coalesce(F.octet_length("text"), F.lit(0)) + F.lit(row_bytes).cast("long")
    blocks = placed.groupBy("__file", "__block").agg(F.min("__row"), F.count("*"), F.sum(weight)).collect()
    ranges = plan_ranges([tuple(b) for b in blocks], shards)
    old = {name: at for at, name in enumerate(sorted(files))}
    rows = [(r.file, r.block, r.first, r.stop, r.shard, r.slot - r.first, old[r.file] != r.shard) for r in ranges]
    places = spark.createDataFrame(
        rows, "__file string, __block int, __first long, __stop long, shard int, __shift long, moved boolean")
    here = (F.col("__row") >= F.col("__first")) & (F.col("__row") < F.col("__stop"))
    dealt = placed.join(F.broadcast(places), ["__file", "__block"]).where(here).select(
        *columns, "shard", (F.col("__row") + F.col("__shift")).alias("slot"), "moved")

    # A shard that neither gains nor loses rows keeps its file.
    touched = {r[4] for r in rows if r[6]} | {old[r[0]] for r in rows if r[6]}
    path = job_dir(spark, "shards")
    dealt.where(F.col("shard").isin(sorted(touched))).write.partitionBy("shard").parquet(path)
    kind = dealt.drop("shard").schema.add("shard", "integer")
    written = spark.read.schema(kind).parquet(path).select(*dealt.columns)
    if set(range(shards)) <= touched:
        return written
    return written.unionByName(dealt.where(~F.col("shard").isin(sorted(touched))))
