"""Hard negatives: rows of another label that score just below an anchor's own kind.

Anchors that point the same way share one list.  For a cluster of anchors with centre
c and widest angle w, a candidate x at angle a from c scores at most
``|anchor| |x| cos(a - w)`` with any member.  The candidates are sorted by this bound
once for the cluster.  Each member walks the list from the top and stops when the next
bound cannot reach what it still needs, so its result is certain.

The first walk finds the anchor's positives, the second its negatives in the score
windows that the positives set.  Candidates are dealt into blocks; every block of
anchors meets every block of candidates once and the best of all blocks are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.common import saved

#: Rows of a block at most, and how small blocks may get to keep all cores busy.
CANDIDATES_PER_BLOCK = 32768
LEAST_PER_BLOCK = 1024
ANCHORS_PER_BLOCK = 16384
ANCHORS_PER_CLUSTER = 64
#: Candidates that a cluster scores at a time.
STEP = 2048


def clusters(points: np.ndarray, size: int = ANCHORS_PER_CLUSTER, rounds: int = 4) -> list[np.ndarray]:
    """Row numbers of unit vectors, grouped by direction (spherical k-means)."""
    count = -(-len(points) // size)
    centres = points[np.random.default_rng(7).choice(len(points), count, replace=False)]
    for _ in range(rounds):
        nearest = (points @ centres.T).argmax(axis=1)
        centres = np.stack([points[nearest == at].sum(axis=0) if (nearest == at).any() else centres[at] for at in range(count)])
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-12)
    return [rows for at in range(count) if len(rows := np.flatnonzero(nearest == at))]


def _unit(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    norms = np.linalg.norm(rows, axis=1)
    return rows / np.maximum(norms, 1e-12)[:, None], norms


class Best:
    """The k best (score, id) of one anchor in one score window."""

    def __init__(self, k: int, low: float, high: float):
        self.k, self.low, self.high = k, low, high
        self.scores, self.ids = np.zeros(0), np.zeros(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        fit = np.flatnonzero((scores >= self.need) & (scores <= self.high))
        if len(fit):
            scores, ids = np.concatenate([self.scores, scores[fit]]), np.concatenate([self.ids, ids[fit]])
            order = np.lexsort([ids, -scores])[:self.k]
            self.scores, self.ids = scores[order], ids[order]

    @property
    def need(self) -> float:
        """A lower score changes nothing any more."""
        return max(self.low, self.scores[-1]) if len(self.ids) == self.k else self.low


def walk(anchors: np.ndarray, best: list[list[Best]], allowed, candidates: np.ndarray, ids: np.ndarray) -> None:
    """Fill the windows of every anchor from one block of candidates.

    ``allowed(anchor)`` marks the candidates that an anchor may take.
    """
    directions, lengths = _unit(anchors)
    sides, norms = _unit(candidates)
    longest = norms.max(initial=0.0)
    for members in clusters(directions):
        (centre,), _ = _unit(directions[members].sum(axis=0, keepdims=True))
        widest = np.arccos(np.clip(directions[members] @ centre, -1, 1)).max()
        bounds = norms * np.cos(np.maximum(0, np.arccos(np.clip(sides @ centre, -1, 1)) - widest))
        order = np.argsort(-bounds, kind="stable")
        masks = {at: allowed(at)[order] for at in members}
        for start in range(0, len(order), STEP):
            # Rounding may lift or lower a bound by a small part of the longest product.
            reach = lengths * (bounds[order[start]] + 1e-6 * longest) + 1e-6
            members = [at for at in members if any(reach[at] >= window.need for window in best[at])]
            if not members:
                break
            part = order[start:start + STEP]
            for at, scores in zip(members, anchors[members] @ candidates[part].T):
                mask = masks[at][start:start + STEP]
                for window in best[at]:
                    window.add(scores[mask], ids[part[mask]])


def _matrix(x: pa.ChunkedArray) -> np.ndarray:
    return x.combine_chunks().flatten().to_numpy().reshape(len(x), -1).astype(np.float64)


def _search(vectors: DataFrame, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
    """The k best rows of (vec_id, label, x) for every window of every anchor.

    ``anchors`` holds anchor_id, label, x and ``windows``, a list of (low, high).
    Returns anchor_id, high, vec_id and score.
    """
    spark = vectors.sparkSession
    rows = vectors.count()
    busy = min(2 * spark.sparkContext.defaultParallelism, -(-rows // LEAST_PER_BLOCK))
    blocks, parts = max(1, busy, -(-rows // CANDIDATES_PER_BLOCK)), max(1, -(-anchors.count() // ANCHORS_PER_BLOCK))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda column, n: F.pmod(F.xxhash64(column, "x"), F.lit(n)).cast("int")
    listed = vectors.select("vec_id", "label", "x", F.size("x").alias("width"), dealt("vec_id", blocks).alias("block"), every(parts).alias("part"))
    asking = anchors.select("anchor_id", "label", "x", "windows", F.size("x").alias("width"), every(blocks).alias("block"), dealt("anchor_id", parts).alias("part"))
    result = pa.schema([("anchor_id", pa.int64()), ("high", pa.float64()), ("vec_id", pa.int64()), ("score", pa.int64())])

    def search(listed: pa.Table, asking: pa.Table) -> pa.Table:
        if not listed.num_rows or not asking.num_rows:
            return result.empty_table()
        ids, labels = listed["vec_id"].to_numpy(), listed["label"].to_numpy()
        own_ids, own_labels = asking["anchor_id"].to_numpy(), asking["label"].to_numpy()
        best = [[Best(k, w["low"], w["high"]) for w in windows] for windows in asking["windows"].to_pylist()]
        allowed = lambda at: ((labels == own_labels[at]) == same_label) & (ids != own_ids[at])
        walk(_matrix(asking["x"]), best, allowed, _matrix(listed["x"]), ids)
        found = [(own_ids[at], window.high, i, int(score)) for at, windows in enumerate(best) for window in windows for score, i in zip(window.scores, window.ids)]
        return pa.table([pa.array(column, kind.type) for column, kind in zip(zip(*found), result)], schema=result) if found else result.empty_table()

    key = ["width", "block", "part"]
    found = listed.groupBy(*key).cogroup(asking.groupBy(*key)).applyInArrow(search, "anchor_id long, high double, vec_id long, score long")
    return found.withColumn("rank", F.row_number().over(_order("score", "vec_id"))).where(F.col("rank") <= k)


def _order(score: str, vec_id: str):
    return Window.partitionBy("anchor_id", "high").orderBy(F.desc(score), vec_id)


def mine(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, low: int = 80, high: int = 100) -> DataFrame:
    """Hard negatives for every anchor and each of its nearest rows of the same label.

    Both tables hold (vec_id, label, x) with whole-number components, and scores are
    inner products.  An anchor's positives are its ``positives`` best other rows of the
    same label.  For each, the ``negatives`` best rows of other labels are returned that
    score from ``low`` to ``high`` per cent of the positive.  Ties go to the smaller
    vec_id.  Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score
    and negative_score.

    Rows with a NULL in any of the three columns take no part, nor do rows with the
    anchor's own vec_id or with vectors of another length.  Of anchors that share a
    vec_id the one with the smallest label and vector asks.  Repeated candidates count
    as often as they occur.
    """
    vectors = vectors.select("vec_id", F.col("label").cast("long").alias("label"), "x").dropna()
    anchors = anchors.select("vec_id", F.col("label").cast("long").alias("label"), "x").dropna().groupBy(F.col("vec_id").alias("anchor_id")).agg(
        F.min(F.struct("label", "x")).alias("row")).select("anchor_id", "row.*")
    everything = F.array(F.struct(F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high")))
    own_kind = saved(_search(vectors, anchors.withColumn("windows", everything), positives, same_label=True).select(
        "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    # From low to high per cent of the score, in whole numbers.  None lie there for negative scores.
    score = F.col("positive_score")
    window = F.struct(F.ceil(score * low / 100).cast("double").alias("low"), F.floor(score * high / 100).cast("double").alias("high"))
    windows = own_kind.where(score >= 0).groupBy("anchor_id").agg(F.collect_set(window).alias("windows"))  # one per positive at most
    others = _search(vectors, anchors.join(windows, "anchor_id"), negatives, same_label=False)
    return own_kind.withColumn("high", window["high"]).join(others, ["anchor_id", "high"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
