"""Exact top-k inner-product search with paged M-trees.

Inner products become distances: with R the largest norm, each vector x gets one
more component sqrt(R^2 - |x|^2) and each query q gets 0, so that
``|q - x|^2 = |q|^2 + R^2 - 2 q.x`` and the nearest vectors score highest.

Vectors are dealt evenly into trees.  A tree has pages of near vectors.  Every
page keeps a routing point, its distance to the tree's root, a covering radius
and each member's distance to the routing point.  A query visits the pages
nearest first.  The triangle inequality on the stored distances skips pages, and
rows within a page, before any distance to them is computed.  Every block of
queries meets every tree once, and the best of all trees are merged.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_PAGE = 512
ROWS_PER_TREE = 16384
#: Trees may be this small while there are fewer of them than cores.
LEAST_PER_TREE = 2048
#: All queries of a block meet a tree together.  The table is copied once per block.
QUERIES_PER_BLOCK = 32768


def quantized(vectors: DataFrame, scale: float = 64.0, *keep: str) -> DataFrame:
    """Return (vec_id, x) with each component x as floor(scale * x), an integer.

    Columns named in ``keep`` stand between the two.
    Vectors that are NULL, empty or hold a NULL or non-finite component are left out.
    """
    value = F.col("embedding").cast("array<double>")
    bad = F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & (F.size("embedding") > 0))
            .where(~bad).select("vec_id", *keep, F.transform(value, lambda x: F.floor(x * scale)).alias("x")))


def _distances(rows: np.ndarray, to: np.ndarray) -> np.ndarray:
    return np.sqrt(((rows - to) ** 2).sum(axis=-1))


class Tree:
    """Two levels of metric pages over some of the vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, radius: float):
        self.ids, self.vectors = ids, vectors
        lift = np.sqrt(np.maximum(radius**2 - (vectors**2).sum(axis=1), 0))
        points = np.column_stack([vectors, lift])
        self.root = points.mean(axis=0)
        pages = self._split(points, np.arange(len(ids)))
        self.routes = np.array([points[page].mean(axis=0) for page in pages])
        self.to_root = _distances(self.routes, self.root)
        self.pages, self.to_route = [], []
        for page, route in zip(pages, self.routes):
            far = _distances(points[page], route)
            order = np.argsort(far, kind="stable")
            self.pages.append(page[order])
            self.to_route.append(far[order])
        self.cover = np.array([far[-1] for far in self.to_route])

    @staticmethod
    def _split(points: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
        """Halve by nearness to two far members until pages are small."""
        waiting, pages = [rows], []
        while waiting:
            rows = waiting.pop()
            if len(rows) <= ROWS_PER_PAGE:
                pages.append(rows)
                continue
            one = rows[_distances(points[rows], points[rows[0]]).argmax()]
            other = rows[_distances(points[rows], points[one]).argmax()]
            lean = _distances(points[rows], points[one]) - _distances(points[rows], points[other])
            order = np.argsort(lean, kind="stable")  # equal vectors split evenly, too
            waiting += [rows[order[:len(rows) // 2]], rows[order[len(rows) // 2:]]]
        return pages

    def search(self, own_id: int, query: np.ndarray, k: int, radius: float) -> list[tuple[int, int]]:
        """The k best (score, vec_id), ties to the smaller id, without ``own_id``."""
        point, slack = np.append(query, 0.0), 1e-6 * (1 + radius)
        top = float(query @ query) + radius**2
        root = _distances(self.root, point)
        best: list[tuple[int, int]] = []  # a heap of (score, -vec_id)
        reach = np.inf  # the distance of the worst kept score
        # A bound from stored distances alone decides which routes to compute.
        queue = [(max(0.0, abs(root - far) - cover), page, None)
                 for page, (far, cover) in enumerate(zip(self.to_root.tolist(), self.cover.tolist()))]
        heapq.heapify(queue)
        while queue:
            bound, page, far = heapq.heappop(queue)
            if bound > reach + slack:
                break
            if far is None:
                far = float(_distances(self.routes[page], point))
                heapq.heappush(queue, (max(bound, far - self.cover[page]), page, far))
                continue
            members = self.pages[page]
            low, high = np.searchsorted(self.to_route[page], [far - reach - slack, far + reach + slack])
            members = members[low:high]
            scores = self.vectors[members] @ query
            if len(best) == k:
                some = scores >= best[0][0]
                members, scores = members[some], scores[some]
            for score, vec_id in zip(scores.astype(np.int64).tolist(), self.ids[members].tolist()):
                if vec_id == own_id:
                    continue
                if len(best) < k:
                    heapq.heappush(best, (score, -vec_id))
                elif (score, -vec_id) > best[0]:
                    heapq.heapreplace(best, (score, -vec_id))
            if len(best) == k:
                reach = float(np.sqrt(max(0.0, top - 2 * best[0][0])))
        return [(score, -vec_id) for score, vec_id in best]


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The k vectors with the highest inner product for every query.

    Both tables hold (vec_id, x) with whole-number components.  Returns query_id,
    rank (from 1), vec_id and score, ties to the smaller vec_id.  A query is
    never its own answer: rows with its vec_id take no part in its search.
    Vectors of another length than the query's take no part either, and a query
    with too few others gets all of them.  Equal query rows count once.  Scores
    are exact below 2^53.
    """
    sizes = vectors.agg(F.count("*").alias("n"), F.max(F.aggregate("x", F.lit(0.0), lambda a, v: a + v * v)).alias("r")).first()
    busy = min(vectors.sparkSession.sparkContext.defaultParallelism, -(-sizes.n // LEAST_PER_TREE))
    trees, radius = max(1, busy, -(-sizes.n // ROWS_PER_TREE)), float(np.sqrt(sizes.r or 0.0))
    queries = queries.dropDuplicates(["vec_id", "x"])
    blocks = max(1, -(-queries.count() // QUERIES_PER_BLOCK))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda n: F.pmod(F.xxhash64("vec_id", "x"), F.lit(n)).cast("int")
    members = vectors.select("vec_id", "x", F.size("x").alias("width"), dealt(trees).alias("tree"), every(blocks).alias("block"))
    asked = queries.select(F.col("vec_id").alias("query_id"), F.col("x").alias("query"), F.xxhash64("x").alias("asked"), F.size("x").alias("width"), dealt(blocks).alias("block"), every(trees).alias("tree"))

    def search(members, asked):
        found = []
        if not asked.num_rows:
            return result.empty_table()
        if members.num_rows:
            matrix = lambda x: x.combine_chunks().flatten().to_numpy().reshape(len(x), -1).astype(np.float64)
            tree = Tree(members["vec_id"].to_numpy(), matrix(members["x"]), radius)
            for at, (own_id, query) in enumerate(zip(asked["query_id"].to_pylist(), matrix(asked["query"]))):
                found += [(at, vec_id, score) for score, vec_id in tree.search(own_id, query, k, radius)]
        at, ids, scores = np.array(found, np.int64).reshape(-1, 3).T
        return pa.table({"query_id": asked["query_id"].take(pa.array(at)), "asked": asked["asked"].take(pa.array(at)), "vec_id": ids, "score": scores})

    result = pa.schema([("query_id", pa.int64()), ("asked", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])
    key = ["width", "tree", "block"]
    found = members.groupBy(*key).cogroup(asked.groupBy(*key)).applyInArrow(
        search, "query_id long, asked long, vec_id long, score long")
    order = Window.partitionBy("query_id", "asked").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
