"""Nearest neighbours by cosine with vantage-point trees, one per shard of the vectors.

On vectors of length one, the distance between ends falls as the cosine
rises, so a tree of balls around vantage points finds the nearest: a half of a
ball is skipped when the triangle inequality puts all of it beyond the
neighbours at hand. ``relax`` above one skips more and may miss some; at one
the search is exact.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LEAF = 256
#: Vectors per tree, and queries that search it together.
SHARD, BLOCK = 20_000, 5_000


class Search:
    """The best ``k`` of one shard for a block of queries."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int, relax: float) -> None:
        self.ids, self.vectors, self.lengths = ids, vectors, np.linalg.norm(vectors, axis=1)
        self.query_ids, self.queries, self.query_lengths = query_ids, queries, np.linalg.norm(queries, axis=1)
        self.k, self.relax = k, relax
        self.scores = np.full((len(queries), k), -np.inf)
        self.found = np.full((len(queries), k), np.iinfo(np.int64).max)
        self.unit, self.query_unit = vectors / self.lengths[:, None], queries / self.query_lengths[:, None]

    def offer(self, q: np.ndarray, v: np.ndarray) -> None:
        """Compare queries with vectors and keep the best, the smaller id first among equals."""
        # Not a matrix product: equal vectors must get equal scores wherever they stand.
        score = np.einsum("qd,vd->qv", self.queries[q], self.vectors[v]) / (self.query_lengths[q, None] * self.lengths[v])
        score[self.query_ids[q, None] == self.ids[v]] = -np.inf
        score = np.hstack([self.scores[q], score])
        ids = np.hstack([self.found[q], np.broadcast_to(self.ids[v], (len(q), len(v)))])
        best = np.lexsort((ids, -score), axis=1)[:, :self.k]
        self.scores[q], self.found[q] = np.take_along_axis(score, best, 1), np.take_along_axis(ids, best, 1)

    def reach(self, q: np.ndarray) -> np.ndarray:
        """The distance within which a query's k-th neighbour at hand lies."""
        return np.sqrt(np.maximum(0, 2 - 2 * np.maximum(self.scores[q, -1], -1))) + 1e-7

    def visit(self, v: np.ndarray, q: np.ndarray) -> None:
        """Search the ball of the vectors ``v``, halving it around a vantage point."""
        if len(v) <= LEAF:
            return self.offer(q, v)
        point = self.unit[v[0]]
        away = np.linalg.norm(self.unit[v] - point, axis=1)
        order = np.argsort(away, kind="stable")
        inner, outer = v[order[:len(v) // 2]], v[order[len(v) // 2:]]
        border_in, border_out = away[order[len(v) // 2 - 1]], away[order[len(v) // 2]]
        own = np.linalg.norm(self.query_unit[q] - point, axis=1)
        near = own <= (border_in + border_out) / 2
        for first, second, mine, gap in ((inner, outer, near, border_out - own), (outer, inner, ~near, own - border_in)):
            if mine.any():
                self.visit(first, q[mine])
                if (on := gap[mine] * self.relax <= self.reach(q[mine])).any():
                    self.visit(second, q[mine][on])


def _search(k: int, relax: float, queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
    if queries.empty or vectors.empty:
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
    stack = lambda frame: np.stack(frame["vector"].to_numpy()).astype(np.float64)
    vectors = vectors.sort_values("vec_id")
    search = Search(vectors["vec_id"].to_numpy(), stack(vectors), queries["vec_id"].to_numpy(), stack(queries), k, relax)
    search.visit(np.arange(len(vectors)), np.arange(len(queries)))
    query, place = np.nonzero(search.scores > -np.inf)
    return pd.DataFrame({"query_id": search.query_ids[query], "vec_id": search.found[query, place], "score": search.scores[query, place]})


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, relax: float = 1.0, vec_id: str = "vec_id",
            vector: str = "embedding", shard: int = SHARD, block: int = BLOCK) -> DataFrame:
    """The ``k`` nearest of ``vectors`` for each of ``queries``, nearest first, ties to the smaller id.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the
    cosine in double precision. A vector with the query's own id is no
    neighbour. Rows without an id, and vectors that are null, zero or hold
    null or non-finite components, take no part; vectors of different lengths
    are never compared. Repeated rows count each, repeated query rows once.
    """
    def usable(frame: DataFrame) -> DataFrame:
        finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
        return (frame.select(F.col(vec_id).alias("vec_id"), F.col(vector).alias("vector")).where("vec_id is not null")
                .where(F.forall("vector", finite) & F.exists("vector", lambda x: x != 0)).withColumn("length", F.size("vector")))
    vectors, queries = usable(vectors), usable(queries).dropDuplicates(["vec_id"])
    shards, blocks = math.ceil(vectors.count() / shard) or 1, math.ceil(queries.count() / block) or 1
    every = lambda name, n: F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)
    hashed = lambda name, n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int").alias(name)
    left = queries.select("*", hashed("block", blocks)).select("*", every("shard", shards))
    right = vectors.select("*", hashed("shard", shards)).select("*", every("block", blocks))
    keys = ["length", "shard", "block"]
    found = left.groupBy(keys).cogroup(right.groupBy(keys)).applyInPandas(
        lambda asked, among: _search(k, relax, asked, among), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
