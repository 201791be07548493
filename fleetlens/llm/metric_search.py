"""Exact search for the highest inner products with M-trees.

With one more component, which brings all vectors to the same length, the
highest inner product is the smallest Euclidean distance. Vectors are dealt to
trees of bounded size. A tree's nodes are pages of entries, each with a centre,
the radius that covers what is below it and its distance to the page's own
centre. A query takes the most promising page first; the triangle inequality
rules out entries by the stored distances alone, and ends the search.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.session import cut_lineage

SCALE = 1024
TOP = 10
PAGE = 128
FANOUT = 16
TREE_VECTORS = 8192
QUERY_BLOCK = 2048


@dataclass
class Node:
    """A page: its entries' rows (vectors in a leaf, else centres), distances to the
    page's centre, and the radii and pages below them."""

    rows: np.ndarray
    to_parent: np.ndarray
    radii: np.ndarray
    below: list[Node] = field(default_factory=list)


class MTree:
    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order].astype(np.float64)
        norms = (self.vectors ** 2).sum(axis=1)
        self.reach = float(norms.max())
        self.lifted = np.hstack([self.vectors, np.sqrt(self.reach - norms)[:, None]])
        self.slack = 1e-6 * (1 + self.reach ** 0.5)
        self.root = self._page(np.arange(len(ids)), 0, np.random.default_rng(0))
        self.distances = 0

    def _from(self, row: int, rows: np.ndarray) -> np.ndarray:
        return np.sqrt(((self.lifted[rows] - self.lifted[row]) ** 2).sum(axis=1))

    def _page(self, rows: np.ndarray, centre: int, rng: np.random.Generator) -> Node:
        to_centre = self._from(centre, rows)
        if len(rows) <= PAGE:
            return Node(rows, to_centre, np.zeros(len(rows)))
        centres = rng.choice(rows, FANOUT, replace=False)
        nearest = np.argmin([self._from(c, rows) for c in centres], axis=0)
        parts = [rows[nearest == k] for k in range(FANOUT)]
        if max(map(len, parts)) > 0.9 * len(rows):  # many equal vectors: any even split is as good
            parts = np.array_split(rows, FANOUT)
        kept = [(c, p) for c, p in zip(centres, parts) if len(p)]
        heads = np.array([c for c, _ in kept])
        return Node(heads, self._from(centre, heads), np.array([self._from(c, p).max() for c, p in kept]),
                    [self._page(p, c, rng) for c, p in kept])

    def search(self, own_id: int, query: np.ndarray, top: int = TOP) -> list[tuple[int, int]]:
        """(score, id) of the highest inner products, ties by the smaller id, without
        ``own_id``."""
        query = query.astype(np.float64)
        square = float(query @ query) + self.reach
        apart = lambda score: np.sqrt(np.maximum(square - 2 * score, 0))
        best: list[tuple[int, int]] = []
        limit, n = np.inf, 0
        pages = [(0.0, n, self.root, float(apart(self.vectors[0] @ query)))]
        while pages and pages[0][0] <= limit:
            _, _, page, to_centre = heapq.heappop(pages)
            near = np.abs(to_centre - page.to_parent) - page.radii <= limit
            rows = page.rows[near]
            scores = self.vectors[rows] @ query
            self.distances += len(rows)
            if page.below:
                distances = apart(scores)
                for at, distance, least in zip(np.flatnonzero(near), distances, distances - page.radii[near]):
                    if least <= limit:
                        n += 1
                        heapq.heappush(pages, (max(0.0, float(least)), n, page.below[at], float(distance)))
                continue
            if len(best) == top:
                rows, scores = rows[scores >= best[-1][0]], scores[scores >= best[-1][0]]
            if len(rows):
                met = [(int(s), int(i)) for s, i in zip(scores, self.ids[rows]) if i != own_id]
                best = sorted(best + met, key=lambda x: (-x[0], x[1]))[:top]
                if len(best) == top:
                    limit = float(apart(best[-1][0])) + self.slack
        return best


def whole_vectors(embeddings: DataFrame) -> DataFrame:
    """vec_id and vector, with every component x as floor(1024 * x). Vectors that are null or
    hold null or non-finite components are left out."""
    x = lambda c: c.cast("double")
    usable = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(x(c)) < float("inf")))
    return embeddings.filter(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & usable).select(
        "vec_id", F.transform("embedding", lambda c: F.floor(x(c) * SCALE).cast("double")).alias("vector"))


def search_similar(embeddings: DataFrame, every: int = 100, top: int = TOP) -> DataFrame:
    """For each row of (vec_id, embedding) whose id is divisible by ``every`` the ``top``
    other rows with the highest inner products of whole-number vectors: query_id,
    rank, vec_id and score; ties go to the smaller id. Only vectors of the same length
    are compared; exactly repeated rows count once; a row with the query's id isn't
    its match. Fewer rows give shorter lists, an empty table none.

    Trees and blocks of queries have bounded sizes, and each pair of them is a task of
    its own, so no task holds more as the table grows."""
    vectors = cut_lineage(whole_vectors(embeddings).distinct())
    queries = vectors.filter(F.col("vec_id") % every == 0)
    trees = -(-vectors.count() // TREE_VECTORS) or 1
    blocks = -(-queries.count() // QUERY_BLOCK) or 1
    number = lambda n, seed: F.pmod(F.xxhash64("vec_id", "vector", F.lit(seed)), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    size = F.size("vector").alias("size")
    stored = vectors.select("vec_id", "vector", size, number(trees, 1).alias("tree")).withColumn("block", each(blocks))
    asked = queries.select("vec_id", "vector", size, number(blocks, 2).alias("block")).withColumn("tree", each(trees))

    def found(rows: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(rows) and len(wanted):
            tree = MTree(rows["vec_id"].to_numpy(), np.stack(rows["vector"]))
            for query_id, vector in zip(wanted["vec_id"], wanted["vector"]):
                out += [(query_id, i, s) for s, i in tree.search(query_id, vector, top)]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"]).astype("int64")

    keys = ["size", "tree", "block"]
    met = stored.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(found, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return met.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top).select(
        "query_id", "rank", "vec_id", "score")
