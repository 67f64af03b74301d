"""Approximate nearest neighbours through random projections and kd-trees.

Vectors are projected onto a few random normal directions. The squared
projected distance of two points, divided by their squared distance, follows
a chi-square distribution, so near points stay near. Every shard of the
candidates indexes its projections in a kd-tree. A query takes the leaves in
order of projected distance and verifies their vectors by the original inner
product, until the chi-square test says that a better one would have shown up
already with the chosen confidence.

The largest inner product becomes the smallest distance by one more
coordinate that brings all candidates to equal length. All vectors are
indexed. Zero vectors take no part, nor do those that ``usable_vectors``
names. Scores are exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsecube.llm.staging import table
from pulsecube.llm.vectors import matrix, ranked, search_in_blocks, usable_vectors

DIRECTIONS = 8
CONFIDENCE = 0.95
SHARD_ROWS = 8192
LEAF_ROWS = 128
QUERIES_AT_ONCE = 256


def chi_square_bound(confidence: float, freedom: int = DIRECTIONS) -> float:
    """The value that a chi-square variable with an even number of degrees of freedom stays below."""
    low, high = 0.0, 1000.0
    for _ in range(60):
        half = (low + high) / 4
        below = 1 - math.exp(-half) * sum(half**j / math.factorial(j) for j in range(freedom // 2))
        low, high = (2 * half, high) if below < confidence else (low, 2 * half)
    return high


class ProjectedShard:
    """Some candidates with a kd-tree over their projections."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, radius: float, directions: np.ndarray):
        order = np.argsort(ids)
        self.ids, self.vectors, self.radius, self.directions = ids[order], vectors[order], radius, directions
        lift = np.sqrt(np.maximum(0, radius**2 - (self.vectors**2).sum(axis=1)))
        self.points = np.column_stack([self.vectors, lift]) @ directions
        leaves = self.leaves(np.arange(len(ids)))
        self.low = np.array([self.points[leaf].min(axis=0) for leaf in leaves])
        self.high = np.array([self.points[leaf].max(axis=0) for leaf in leaves])
        self.members = np.full((len(leaves), max(map(len, leaves))), -1)
        for at, leaf in enumerate(leaves):
            self.members[at, :len(leaf)] = leaf

    def leaves(self, rows: np.ndarray) -> list[np.ndarray]:
        """Rows split at the median of the widest direction until few are left; equal points keep their order."""
        if len(rows) <= LEAF_ROWS:
            return [rows]
        points = self.points[rows]
        widest = np.argmax(points.max(axis=0) - points.min(axis=0))
        rows = rows[np.argsort(points[:, widest], kind="stable")]
        half = len(rows) // 2
        return self.leaves(rows[:half]) + self.leaves(rows[half:])

    def search(self, own: np.ndarray, queries: np.ndarray, k: int, bound: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the best candidates found for each query; unused places score minus infinity."""
        lengths = np.linalg.norm(queries, axis=1)
        around = (queries * (self.radius / lengths)[:, None]) @ self.directions[:-1]
        gaps = np.maximum(0, np.maximum(self.low - around[:, None], around[:, None] - self.high))
        gaps = (gaps**2).sum(axis=2)
        order = np.argsort(gaps, axis=1, kind="stable")
        gaps = np.take_along_axis(gaps, order, axis=1)
        ids = np.full((len(queries), k), np.iinfo(np.int64).max)
        scores = np.full((len(queries), k), -np.inf)
        active = np.arange(len(queries))
        for turn in range(order.shape[1]):
            members = self.members[order[active, turn]]
            new = np.einsum("qd,qmd->qm", queries[active], self.vectors[members])
            new_ids = self.ids[members]
            new[(members < 0) | (new_ids == own[active, None])] = -np.inf
            all_ids = np.concatenate([ids[active], new_ids], axis=1)
            all_scores = np.concatenate([scores[active], new], axis=1)
            best = np.lexsort((all_ids, -all_scores), axis=1)[:, :k]
            ids[active] = np.take_along_axis(all_ids, best, axis=1)
            scores[active] = np.take_along_axis(all_scores, best, axis=1)
            if turn + 1 < order.shape[1]:
                distance = 2 * self.radius**2 - 2 * self.radius * scores[active, -1] / lengths[active]
                active = active[gaps[active, turn + 1] <= bound * np.maximum(0, distance)]
                if not len(active):
                    break
        return ids, scores


def nearest(vectors: DataFrame, queries: DataFrame, k: int, confidence: float = CONFIDENCE, seed: int = 11) -> DataFrame:
    """query_id, rank, vec_id and score of the ``k`` nearest candidates found for every query."""
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    rows, width, radius = vectors.agg(F.count(F.lit(1)), F.max(F.size("embedding")), F.max(norm)).first()
    width, radius = width or 1, radius or 1.0
    directions = np.random.default_rng(seed).normal(size=(width + 1, DIRECTIONS))
    bound = chi_square_bound(confidence)
    shards = vectors.repartition(math.ceil(rows / SHARD_ROWS) or 1, "vec_id")

    def search(block: pd.DataFrame) -> DataFrame:
        shared = vectors.sparkSession.sparkContext.broadcast(
            (block["vec_id"].to_numpy(np.int64), matrix(block["embedding"], width)))

        def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            shard = [(b["vec_id"].to_numpy(np.int64), matrix(b["embedding"], width)) for b in batches if len(b)]
            if not shard:
                return
            index = ProjectedShard(*map(np.concatenate, zip(*shard)), radius, directions)
            own, wanted = shared.value
            for start in range(0, len(own), QUERIES_AT_ONCE):
                part = slice(start, start + QUERIES_AT_ONCE)
                ids, scores = index.search(own[part], wanted[part], k, bound)
                found = scores > -np.inf
                yield pd.DataFrame({
                    "query_id": np.repeat(own[part], found.sum(axis=1)), "vec_id": ids[found], "score": scores[found]})

        return shards.mapInPandas(scan, "query_id long, vec_id long, score double")

    return ranked(search_in_blocks(queries, search), k)


def nearest_embeddings(spark: SparkSession, folder: str, every: int = 20, k: int = 20) -> DataFrame:
    """The ``k`` nearest vectors found for every vector whose id is divisible by ``every``."""
    vectors = usable_vectors(table(spark, folder, "embeddings")).where(F.exists("embedding", lambda x: x != 0))
    return nearest(vectors, vectors.where(F.col("vec_id") % every == 0), k)
