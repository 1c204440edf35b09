"""Hard negatives for contrastive training: rows of another label that are nearly as
close to an anchor as its positives.

Vectors are dealt to shards. Each shard has an inverted multi-index: one codebook for
each half of the components, so that a pair of half-codes forms a cell. A search visits
the cells in order of the highest score they can hold, which is the sum of two half
bounds (the centre's score, plus the half-cluster's radius times the anchor's length).
It ends once what is still to come can't change the answer, so results are exact.

Positives are found first, over all shards. Their scores then open a window each, and a
second search fills the windows.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.neighbours import usable
from starloom.llm.storage import saved

MOST_CODES = 32
SAMPLE = 4_096  # rows of a shard that its codebooks are fitted on
SHARD_BYTES = 128 << 20
_ROWS_AT_ONCE = 1_024


def codebook(points: np.ndarray, codes: int, rounds: int = 6) -> np.ndarray:
    """Centres of ``codes`` clusters, by Lloyd's iteration."""
    centres = points[np.linspace(0, len(points) - 1, codes).astype(int)]
    for _ in range(rounds):
        code = nearest_centre(points, centres)
        count = np.bincount(code, minlength=codes)
        sums = np.zeros_like(centres)
        np.add.at(sums, code, points)
        centres = np.where(count[:, None] > 0, sums / np.maximum(count, 1)[:, None], centres)
    return centres


def nearest_centre(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres**2).sum(axis=1) - 2 * points @ centres.T, axis=1)


class MultiIndex:
    """An inverted multi-index over the rows of one shard."""

    def __init__(self, points: np.ndarray):
        codes = int(np.clip((len(points) / 32) ** 0.5, 1, MOST_CODES))
        self.half, self.centres, self.radius, own = points.shape[1] // 2, [], [], []
        for part in (points[:, :self.half], points[:, self.half:]):
            centres = codebook(part[:: -(-len(part) // SAMPLE)], codes)
            code = nearest_centre(part, centres)
            radius = np.zeros(codes)
            np.maximum.at(radius, code, np.linalg.norm(part - centres[code], axis=1))
            self.centres.append(centres)
            self.radius.append(radius)
            own.append(code)
        cell = own[0] * codes + own[1]
        self.codes, self.order = codes, np.argsort(cell, kind="stable")
        self.begin = np.searchsorted(cell[self.order], np.arange(codes * codes + 1))
        self.points = points[self.order]

    def visit(self, anchor: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """Rows with their scores, a few cells at a time, and a bound for all that follow."""
        order, bounds = [], []
        for centres, radius, part in zip(self.centres, self.radius, (anchor[:self.half], anchor[self.half:]), strict=True):
            bound = centres @ part + radius * np.linalg.norm(part)
            bound += 1e-9 * (np.abs(bound) + 1)  # rounding
            order.append(np.argsort(-bound))
            bounds.append(bound[order[-1]])
        first, second = (b.tolist() for b in bounds)
        waiting, cells, rows = [(-first[0] - second[0], 0, 0)], [], 0
        while waiting:
            _, i, j = heapq.heappop(waiting)
            # Each pair of places is reached from one other only.
            if j + 1 < self.codes:
                heapq.heappush(waiting, (-first[i] - second[j + 1], i, j + 1))
            if j == 0 and i + 1 < self.codes:
                heapq.heappush(waiting, (-first[i + 1] - second[0], i + 1, 0))
            cell = order[0][i] * self.codes + order[1][j]
            a, b = self.begin[cell], self.begin[cell + 1]
            if b > a:
                cells.append(np.arange(a, b))
                rows += b - a
            if cells and (rows >= _ROWS_AT_ONCE or not waiting):
                found = np.concatenate(cells)
                yield self.order[found], self.points[found] @ anchor, -waiting[0][0] if waiting else -np.inf
                cells, rows = [], 0


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    return np.lexsort((ids, -scores))[:k]


def best_within(index: MultiIndex, ids: np.ndarray, allowed: np.ndarray, anchor: np.ndarray, windows: list[tuple[float, float]],
                k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each window of scores (both ends included) the ``k`` highest allowed rows in
    it, as ids and scores; ties go to smaller ids."""
    found = [(np.zeros(0, np.int64), np.zeros(0)) for _ in windows]
    for rows, scores, bound in index.visit(anchor):
        rows, scores = rows[allowed[rows]], scores[allowed[rows]]
        open_ones = False
        for n, (low, high) in enumerate(windows):
            own_ids, own = found[n]
            inside = (scores >= low) & (scores <= high)
            if inside.any():
                own_ids, own = np.concatenate([own_ids, ids[rows[inside]]]), np.concatenate([own, scores[inside]])
                top = _best(own_ids, own, k)
                found[n] = own_ids, own = own_ids[top], own[top]
            # A window is certain once no coming row can enter it, or none that is as good.
            open_ones |= bound >= low and (len(own) < k or bound >= own[-1])
        if not open_ones:
            break
    return found


Search = Callable[[MultiIndex, pd.DataFrame, pd.DataFrame], pd.DataFrame]


def _in_shards(dealt: DataFrame, asked: DataFrame, grid: list[str], shards: int, search: Search, schema: str) -> DataFrame:
    def cell(points: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
        if points.empty or anchors.empty:
            return pd.DataFrame({name.split()[0]: [] for name in schema.split(", ")})
        return search(MultiIndex(np.stack(points["vector"].to_numpy()).astype(float)), points, anchors)

    spread = asked.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    return dealt.groupBy(*grid).cogroup(spread.groupBy(*grid)).applyInPandas(cell, schema)


def mine_hard_negatives(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, low: int = 80, high: int = 100,
                        scale: float | None = None, id: str = "vec_id", label: str = "label", vector: str = "embedding") -> DataFrame:
    """For each anchor and each of its positives, the nearest rows of other labels that
    score between ``low`` and ``high`` percent of what the positive scores.

    Scores are inner products, higher is closer, ties go to the smaller id. An anchor's
    positives are its ``positives`` closest rows of the same label but other id. Returns
    ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score``
    and ``negative_score``; fewer rows where fewer qualify, none for a positive of
    negative score.

    With ``scale``, components become floor(scale * x), so that scores are whole numbers
    and don't depend on the order of additions; they are exact up to 2^46. Rows without an
    id or a label, and vectors that are null, empty or hold a null or non-finite component,
    take no part. Repeated rows each count as candidates; repeated anchors are answered once.
    """
    def table(df: DataFrame, purpose: str) -> DataFrame:
        own = F.col("vector")
        if scale:
            own = F.transform("vector", lambda x: F.floor(scale * x).cast("double"))
        return saved(df.select(F.col(id).cast("long").alias("id"), F.col(label).cast("string").alias("label"),
                               F.col(vector).cast("array<double>").alias("vector"))
                     .where(F.col("id").isNotNull() & F.col("label").isNotNull() & usable(F.col("vector")))
                     .select("id", "label", own.alias("vector"), F.size("vector").alias("size")), purpose)

    candidates = table(rows, "candidates")
    asked = table(anchors, "anchors").dropDuplicates().withColumn("anchor", F.xxhash64("id", "label", "vector"))
    total = candidates.agg(F.count(F.lit(1)).alias("rows"), F.max("size").alias("size")).first()
    width = 8 * (total["size"] or 1)
    # Few and large shards copy anchors least, within a task's memory.
    shards = max(1, int((total["rows"] / 1000) ** 0.5), -(-total["rows"] * width // SHARD_BYTES))
    blocks = max(1, -(-asked.count() * width // SHARD_BYTES))
    grid = ["size", "shard", "block"]
    place = F.xxhash64("id", "vector")
    dealt = candidates.withColumn("shard", F.pmod(place, F.lit(shards)).cast("int")).withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    asked = saved(asked.withColumn("block", F.pmod("anchor", F.lit(blocks)).cast("int")), "asked")

    def closest(index: MultiIndex, points: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        ids, labels, found = points["id"].to_numpy(), points["label"].to_numpy(), []
        for a in block.itertuples():
            (near, scores), = best_within(index, ids, (labels == a.label) & (ids != a.id), a.vector, [(-np.inf, np.inf)], positives)
            found.append(pd.DataFrame({"anchor": a.anchor, "positive_id": near, "positive_score": scores}))
        return pd.concat(found)

    def others(index: MultiIndex, points: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        ids, labels, found = points["id"].to_numpy(), points["label"].to_numpy(), []
        for a in block.itertuples():
            windows = [(low * p / 100, high * p / 100) for p in a.scores]
            for n, (near, scores) in enumerate(best_within(index, ids, labels != a.label, a.vector, windows, negatives)):
                found.append(pd.DataFrame({"anchor": a.anchor, "place": n, "negative_id": near, "negative_score": scores}))
        return pd.concat(found)

    def ranked(df: DataFrame, group: list[str], score: str, row: str, most: int) -> DataFrame:
        order = Window.partitionBy(*group).orderBy(F.desc(score), row)
        return df.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)

    near = _in_shards(dealt, asked, grid, shards, closest, "anchor long, positive_id long, positive_score double")
    near = ranked(near, ["anchor"], "positive_score", "positive_id", positives)
    listed = near.groupBy("anchor").agg(F.array_sort(F.collect_list(F.struct("rank", "positive_id", "positive_score"))).alias("positives"))
    asked = saved(asked.join(listed, "anchor").withColumn("scores", F.col("positives.positive_score")), "with-positives")
    found = _in_shards(dealt, asked.drop("positives"), grid, shards, others, "anchor long, place int, negative_id long, negative_score double")
    found = ranked(found, ["anchor", "place"], "negative_score", "negative_id", negatives)
    positive = F.get("positives", F.col("place"))
    number = "long" if scale else "double"
    return found.join(asked.select("anchor", F.col("id").alias("anchor_id"), "positives"), "anchor").select(
        "anchor_id", positive["positive_id"].alias("positive_id"), "rank", "negative_id",
        positive["positive_score"].cast(number).alias("positive_score"), F.col("negative_score").cast(number).alias("negative_score"))
