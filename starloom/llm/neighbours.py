"""Search of every vector for each of many queries, in a grid of shards.

Vectors are dealt to shards and queries to blocks; a task searches one shard for one
block. Each query first searches a single shard. Its k-th score there goes along to
all others, which return only what can still be among the best. Shards and blocks are of
equal size, which copies the fewest bytes, and grow with the square root of the rows.

``exact_top_k`` searches a shard by a KD-tree. ``approximate_top_k`` scans one-bit
codes of randomly rotated vectors and reranks those whose error bound allows.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.storage import saved

LEAF = 256
MOST_BYTES = 64 << 20  # of the vectors of a shard, and of a block
ERROR_WIDTH = 1.9  # standard deviations of the estimate that the error bound covers
_FOUND = "query long, query_id long, vec_id long, score double"
_SIGNS = np.unpackbits(np.arange(256, dtype=np.uint8)[None], axis=0).astype(np.float32) * 2 - 1  # of each byte's bits
Search = Callable[[pd.DataFrame, pd.DataFrame, int], pd.DataFrame]


def usable(vector: Column) -> Column:
    """Whether a vector has components, all of them finite."""
    return F.coalesce((F.size(vector) > 0) & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    return np.lexsort((ids, -scores))[:k]


def _rows(queries: pd.DataFrame, found: list[tuple[np.ndarray, np.ndarray]]) -> pd.DataFrame:
    """The ids and scores found for each query as one table."""
    ids, scores = zip(*found, strict=True)
    of = queries[["query", "id"]].loc[queries.index.repeat([len(x) for x in ids])]
    return pd.DataFrame({"query": of["query"].to_numpy(), "query_id": of["id"].to_numpy(), "vec_id": np.concatenate(ids),
                         "score": np.concatenate(scores)})


class BoxTree:
    """KD-tree over points: median splits along the widest side, and each node's
    tight bounding box."""

    def __init__(self, points: np.ndarray):
        self.order = np.arange(len(points))
        self.ranges, self.children, low, high = [(0, len(points))], [], [], []
        for a, b in self.ranges:  # grows while it runs
            own = points[self.order[a:b]]
            low.append(own.min(axis=0))
            high.append(own.max(axis=0))
            if b - a <= LEAF:
                self.children.append(())
                continue
            half = (b - a) // 2
            split = np.argpartition(own[:, np.argmax(high[-1] - low[-1])], half)
            self.order[a:b] = self.order[a:b][split]
            self.children.append((len(self.ranges), len(self.ranges) + 1))
            self.ranges += [(a, a + half), (a + half, b)]
        self.low, self.high, self.points = np.array(low), np.array(high), points[self.order]

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """The highest inner product that each query can have in each node's box."""
        return np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T


def _search_tree(vectors: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    tree = BoxTree(np.stack(vectors["vector"].to_numpy()).astype(float))
    ids, asked = vectors["id"].to_numpy()[tree.order], np.stack(queries["vector"].to_numpy()).astype(float)
    bounds = (bound for at in range(0, len(asked), LEAF) for bound in tree.bounds(asked[at:at + LEAF]))
    found = []
    for query, vector, bound in zip(queries.itertuples(), asked, bounds, strict=True):
        best, scores, least = np.zeros(0, np.int64), np.zeros(0), query.floor
        waiting = [(-bound[0], 0)]
        while waiting and -waiting[0][0] >= least:
            node = heapq.heappop(waiting)[1]
            for child in tree.children[node]:
                if bound[child] >= least:
                    heapq.heappush(waiting, (-bound[child], child))
            if tree.children[node]:
                continue
            a, b = tree.ranges[node]
            new = tree.points[a:b] @ vector
            near = np.flatnonzero((new >= least) & (ids[a:b] != query.id))
            if len(near):
                best, scores = np.concatenate([best, ids[a:b][near]]), np.concatenate([scores, new[near]])
                top = _best(best, scores, k)
                best, scores = best[top], scores[top]
                if len(top) == k:
                    least = max(least, scores[-1])
        found.append((best, scores))
    return _rows(queries, found)


@cache
def rotation(dimensions: int, seed: int = 7) -> np.ndarray:
    """A random orthogonal matrix, the same in every task."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((dimensions, dimensions)))
    return q * np.sign(np.diag(r))


def one_bit_codes(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs of the rotated vectors, and two scalars for each: its length, and
    the inner product of its direction with that of its code."""
    turned = vectors @ rotation(vectors.shape[1])
    length = np.linalg.norm(vectors, axis=1)
    fit = np.abs(turned).sum(axis=1) / (length * vectors.shape[1] ** 0.5)
    return np.packbits(turned > 0, axis=1), length, fit


def estimated_products(codes: np.ndarray, length: np.ndarray, fit: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated inner product of each query with each coded vector, and its error bound.

    A table for each query holds what each value of each byte of a code adds, so the codes
    stay packed."""
    d = queries.shape[1]
    turned = np.zeros((len(queries), codes.shape[1], 8), np.float32)
    turned.reshape(len(queries), -1)[:, :d] = queries @ rotation(d) / d**0.5
    adds = turned @ _SIGNS
    estimate = np.zeros((len(queries), len(codes)), np.float32)
    for byte, values in enumerate(codes.T):
        estimate += adds[:, byte].take(values, axis=1)
    estimate *= (length / fit).astype(np.float32)
    spread = length * np.sqrt(np.maximum(1 - fit**2, 0)) / fit / max(d - 1, 1) ** 0.5
    return estimate, ERROR_WIDTH * np.linalg.norm(queries, axis=1)[:, None] * spread + 1e-5 * length


def _search_codes(vectors: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    points, asked = np.stack(vectors["vector"].to_numpy()).astype(float), np.stack(queries["vector"].to_numpy()).astype(float)
    ids, codes, found = vectors["id"].to_numpy(), one_bit_codes(points), []
    step = max(1, min(LEAF, 2**22 // len(ids)))
    for at in range(0, len(queries), step):
        estimates, errors = estimated_products(*codes, asked[at:at + step])
        for query, vector, estimate, error in zip(queries[at:at + step].itertuples(), asked[at:at + step], estimates, errors, strict=True):
            estimate[ids == query.id] = -np.inf
            least = query.floor
            if len(ids) > k:  # the k that look best give a first k-th score
                first = np.argpartition(-estimate, k)[:k]
                if np.isfinite(estimate[first]).all():
                    least = max(least, (points[first] * vector).sum(axis=1).min())
            near = np.flatnonzero((estimate + error >= least) & (ids != query.id))
            scores = (points[near] * vector).sum(axis=1)
            near, scores = near[scores >= least], scores[scores >= least]
            top = _best(ids[near], scores, k)
            found.append((ids[near][top], scores[top]))
    return _rows(queries, found)


def cell_side(rows: int, components: int) -> int:
    """How many vectors a shard, and how many queries a block, should hold."""
    return max(1, min(int((512 * rows) ** 0.5), MOST_BYTES // (8 * max(1, components))))


def _top_k(vectors: DataFrame, queries: DataFrame, k: int, search: Search) -> DataFrame:
    """Search all of ``vectors`` (id, vector) for each row of ``queries``. Vectors only
    meet queries of as many components."""
    rows, components = vectors.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    side = cell_side(rows, components or 0)
    shards, blocks = max(1, -(-rows // side)), max(1, -(-queries.count() // side))
    grid = ["size", "shard", "block"]
    place = F.xxhash64("id", "vector")
    dealt = vectors.select("id", "vector", F.size("vector").alias("size"), F.pmod(place, F.lit(shards)).alias("shard"))
    waiting = queries.select(
        F.col("id"), "vector", F.size("vector").alias("size"), place.alias("query"), F.pmod(place, F.lit(shards)).alias("home"),
        F.pmod(F.shiftright(place, 32), F.lit(blocks)).cast("int").alias("block")).dropDuplicates(["query"])

    def cell(points: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if points.empty or block.empty:
            return pd.DataFrame({"query": [], "query_id": [], "vec_id": [], "score": []})
        return search(points, block, k)

    def searched(asking: DataFrame, blocks: int) -> DataFrame:
        copies = dealt.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        return copies.groupBy(*grid).cogroup(asking.groupBy(*grid)).applyInPandas(cell, _FOUND)

    columns = ["id", "vector", "query", "floor", "size", "block", "shard"]
    lowest = F.lit(float("-inf"))
    # Each query has one home, so those of a shard are few enough to be one block.
    home = waiting.withColumns({"floor": lowest, "shard": F.col("home"), "block": F.lit(0)})
    found = saved(searched(home.select(columns), 1), "first-shard")
    if shards > 1:
        floors = found.groupBy("query").agg(F.when(F.count(F.lit(1)) >= k, F.min("score")).alias("floor"))
        others = F.array_remove(F.sequence(F.lit(0), F.lit(shards - 1)).cast("array<bigint>"), F.col("home"))
        rest = waiting.join(floors, "query", "left").withColumn("floor", F.coalesce("floor", lowest))
        found = found.unionByName(searched(rest.withColumn("shard", F.explode(others)).select(columns), blocks))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _table(rows: DataFrame, id: str, vector: str) -> DataFrame:
    return rows.select(F.col(id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector")).where(
        F.col("id").isNotNull() & usable(F.col("vector")))


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int = 20, id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` vectors of highest inner product for each query, by KD-trees.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the
    smaller id, and fewer vectors than ``k`` are all returned. Rows with the query's own
    id are left out. Scores of whole numbers are exact up to 2^53. Rows without an id,
    and vectors that are null, empty or hold a null or non-finite component, take no
    part. Repeated vectors each count; equal queries are answered once.
    """
    return _top_k(saved(_table(vectors, id, vector), "vectors"), saved(_table(queries, id, vector), "queries"), k, _search_tree)


def approximate_top_k(vectors: DataFrame, queries: DataFrame, k: int = 20, id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Like ``exact_top_k``, by one-bit codes: a neighbour is missed if its estimate is
    off by more than the error bound. Scores are exact. Zero vectors take no part."""
    some = F.exists("vector", lambda x: x != 0)
    return _top_k(saved(_table(vectors, id, vector).where(some), "vectors"), saved(_table(queries, id, vector).where(some), "queries"),
                  k, _search_codes)
