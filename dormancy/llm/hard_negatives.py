"""Hard negatives for contrastive training: vectors of other labels that score close below the right ones.

The score of two vectors is their inner product, found exactly.  Each shard of the
vectors is packed into an R-tree by sort-tile-recurse.  A node's bounding box bounds
each component, and so every score under the node; a best-first queue opens a box only
if it can still hold a result.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dormancy.llm.corpus import keep

LEAF = 256
FAN = 8
EXACT = 2**53


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows of whole numbers, the shorter ones filled up with zeros."""
    rows = np.zeros((len(vectors), width))
    for row, vector in zip(rows, vectors):
        row[: len(vector)] = vector
    if width * (np.abs(rows).max(initial=0) + 1) ** 2 < EXACT:
        return rows
    whole = [[*map(int, vector), *[0] * (width - len(vector))] for vector in vectors]
    return np.array(whole, object).reshape(len(vectors), width)


def _tiles(vectors: np.ndarray, rows: np.ndarray, axis: int = 0) -> Iterator[np.ndarray]:
    """Rows in tiles of ``LEAF`` at most: sorted by one component, cut into slabs, each by the next one."""
    tiles, left = -(-len(rows) // LEAF), vectors.shape[1] - axis
    if tiles <= 1 or left <= 0:
        yield from (rows[i : i + LEAF] for i in range(0, len(rows), LEAF))
        return
    slab = LEAF * -(-tiles // max(2, int(np.ceil(tiles ** (1 / left)))))
    rows = rows[np.argsort(vectors[rows, axis], kind="stable")]
    for i in range(0, len(rows), slab):
        yield from _tiles(vectors, rows[i : i + slab], axis + 1)


class BoxTree:
    """An R-tree over vectors with ids and labels, searched for high inner products."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self._tiles = [(ids[tile], labels[tile], vectors[tile]) for tile in _tiles(vectors, np.arange(len(ids)))]
        low = np.array([v.min(axis=0) for _, _, v in self._tiles])
        high = np.array([v.max(axis=0) for _, _, v in self._tiles])
        self._levels = [(low, high)]
        while len(low) > 1:
            starts = np.arange(0, len(low), FAN)
            low, high = np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)
            self._levels.append((low, high))

    def scores(self, vector: np.ndarray) -> Search:
        """Searches for one vector, which share the scores of opened tiles."""
        return Search(self._tiles, self._levels, vector)


class Search:
    """Best rows by their score with one vector."""

    def __init__(self, tiles: list, levels: list, vector: np.ndarray):
        self._tiles, self._levels, self._vector = tiles, levels, vector
        self._up, self._down = np.maximum(vector, 0), np.minimum(vector, 0)
        self._bounds: dict[tuple[int, int], tuple[list, list]] = {}
        self._scored: dict[int, np.ndarray] = {}

    def _below(self, level: int, node: int) -> tuple[list, list]:
        """The least and greatest possible score under each child of a node."""
        if (level, node) not in self._bounds:
            low, high = (side[node * FAN : node * FAN + FAN] for side in self._levels[level - 1])
            least, greatest = low @ self._up + high @ self._down, high @ self._up + low @ self._down
            self._bounds[level, node] = least.tolist(), greatest.tolist()
        return self._bounds[level, node]

    def best(self, count: int, wanted, low: float = -np.inf, high: float = np.inf) -> list[tuple[int, int]]:
        """The first ``count`` rows with a score from ``low`` to ``high``, as ``(score, id)``.

        Higher scores come first, then smaller ids.  ``wanted`` tells from a tile's
        ids and labels which rows count.
        """
        found: list[tuple[int, int]] = []
        queue = [(-high, len(self._levels) - 1, 0)]
        while queue:
            bound, level, node = heappop(queue)
            if len(found) == count and -bound < -found[-1][0]:
                break
            if level:
                for i, (least, greatest) in enumerate(zip(*self._below(level, node))):
                    if greatest >= low and least <= high:
                        heappush(queue, (-min(greatest, high), level - 1, node * FAN + i))
                continue
            ids, labels, vectors = self._tiles[node]
            if node not in self._scored:
                self._scored[node] = vectors @ self._vector
            scores = self._scored[node]
            floor = -found[-1][0] if len(found) == count else low
            fits = np.flatnonzero((scores >= max(floor, low)) & (scores <= high))
            fits = fits[wanted(ids[fits], labels[fits])]
            found = sorted([*found, *zip((-scores[fits]).tolist(), ids[fits].tolist())])[:count]
        return [(int(-score), vec) for score, vec in found]


def _trees(rows: pd.DataFrame, asked: pd.DataFrame) -> Iterator[tuple[pd.Series, Search]]:
    """Each of the anchors asked about, with a search among the rows of a shard."""
    if len(rows) and len(asked):
        width = max(map(len, [*rows["vector"], *asked["vector"]]))
        vectors, own = _matrix(rows["vector"], width), _matrix(asked["vector"], width)
        if own.dtype != vectors.dtype or width * np.abs(own).max(initial=0) * np.abs(vectors).max(initial=0) >= EXACT:
            vectors, own = vectors.astype(object), own.astype(object)
        tree = BoxTree(rows["vec_id"].to_numpy(), rows["label"].to_numpy(), vectors)
        for row, vector in zip(asked.itertuples(), own):
            yield row, tree.scores(vector)


def quantized(vector: Column, steps: int = 256) -> Column:
    """A vector in whole ``steps`` to 1, rounded down; NULL if a component is missing or not finite."""
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(sound, F.transform(vector, lambda x: F.floor(x.cast("double") * steps)))


def hard_negatives(
    vectors: DataFrame,
    anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    least: int = 50,
    most: int = 95,
    shard_rows: int = 8192,
    block_anchors: int = 4096,
) -> DataFrame:
    """The hardest negatives of each anchor and positive.

    ``vectors`` has ``vec_id``, ``label`` and ``vector``, whole numbers; rows with a
    NULL in any of them take no part.  ``anchor`` says which rows are anchors.  An
    anchor's positives are the best rows of its label with another ``vec_id``.
    Its negatives are the best rows of other labels that score between ``least``
    and ``most`` percent of the positive.  Shorter vectors count as filled up with
    zeros.  Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``.

    Every block of anchors meets every shard in a task of its own, and only the
    best rows of each leave it.
    """
    rows = keep(vectors.select("vec_id", "label", "vector").dropna(), "vectors")
    shards = max(1, -(-rows.count() // shard_rows))
    first = F.get("vector", F.lit(0))
    tiled = keep(rows.repartitionByRange(shards, first, "vec_id").withColumn("shard", F.spark_partition_id()), "slabs")
    blocks = max(1, -(-rows.where(anchor).count() // block_anchors))
    used = F.array(*[F.lit(row[0]) for row in tiled.select("shard").distinct().collect()]).cast("array<int>")
    every = tiled.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).groupBy("shard", "block")
    anchors = rows.where(anchor).withColumn("block", F.pmod(F.hash("vec_id"), F.lit(blocks)))

    def search(asked: DataFrame, run, columns: str) -> DataFrame:
        spread = asked.withColumn("shard", F.explode(used)).groupBy("shard", "block")
        return every.cogroup(spread).applyInPandas(run, columns)

    def nearest(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = [
            (row.vec_id, vec, score)
            for row, own in _trees(rows, asked)
            for score, vec in own.best(positives, lambda ids, labels: (labels == row.label) & (ids != row.vec_id))
        ]
        return pd.DataFrame(found, columns=["anchor_id", "positive_id", "positive_score"])

    def hardest(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        for row, own in _trees(rows, asked):
            for vec, aim in zip(row.positive_ids, row.positive_scores):
                aim = int(aim)
                window = -(-least * aim // 100), most * aim // 100
                best = own.best(negatives, lambda ids, labels: labels != row.label, *window) if window[0] <= window[1] else []
                found += [(row.vec_id, vec, aim, other, score) for score, other in best]
        return pd.DataFrame(found, columns=["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    near = search(anchors, nearest, "anchor_id bigint, positive_id bigint, positive_score bigint")
    near = near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= positives)
    both = F.collect_list(F.struct("positive_id", "positive_score"))
    aims = near.groupBy("anchor_id").agg(both.alias("both"))
    aims = aims.select(
        F.col("anchor_id").alias("vec_id"),
        F.col("both.positive_id").alias("positive_ids"),
        F.col("both.positive_score").alias("positive_scores"),
    )
    asked = keep(anchors.join(aims, "vec_id"), "anchors")
    hard = search(
        asked, hardest, "anchor_id bigint, positive_id bigint, positive_score bigint, negative_id bigint, negative_score bigint"
    )
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    ranked = hard.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
