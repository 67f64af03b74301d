"""Exact top-k search by inner product over quantised vectors, longest vectors first.

Every component x becomes the integer floor(256 x). Candidates are searched
by descending length, a chunk at a time. A chunk is skipped if the lengths
alone rule out a new result for every query (Cauchy-Schwarz); longer vectors
may still follow, as a task can read several files. Otherwise vectors are rotated
so that a few coordinates hold most of their length: the partial product over
those plus the product of the remaining lengths bounds a score, and only
candidates whose bound reaches a query's k-th best score are scored in full.

The first thresholds come from the longest vectors, which are scored before
the search. The rotation comes from a sample. Neither changes the result.
See ``usable_vectors`` for rows that take no part. Lengths whose product
passes 2**62 are beyond the range of a score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsecube.llm.staging import staged, table
from pulsecube.llm.vectors import matrix, ranked, search_in_blocks, usable_vectors

SCALE = 256
HEAD = 16
CHUNK = 1024
ROTATION_SAMPLE = 10_000
FIRST_SCORED = 2_000


def quantised(embeddings: pd.Series, width: int) -> np.ndarray:
    return np.floor(SCALE * matrix(embeddings, width))


class Best:
    """The best ``k`` candidates of each query so far, and the score that a new one must reach."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, rotation: np.ndarray, k: int):
        self.ids, self.queries, self.k = ids, queries, k
        turned = queries @ rotation
        self.head, self.rest = turned[:, :HEAD], np.linalg.norm(turned[:, HEAD:], axis=1)
        self.length = np.linalg.norm(queries, axis=1)
        self.least = np.full(len(ids), -np.inf)
        self.found = np.empty((0, 3), np.int64)  # query, score, candidate

    def offer(self, ids: np.ndarray, candidates: np.ndarray, rotation: np.ndarray) -> None:
        """Score what may enter the results."""
        lengths = np.linalg.norm(candidates, axis=1)
        slack = 1e-9 * self.length * lengths.max() + 1e-6
        open_queries = np.flatnonzero(self.length * lengths.max() >= self.least - slack)
        if not len(open_queries):
            return
        turned = candidates @ rotation
        bound = self.head[open_queries] @ turned[:, :HEAD].T
        bound += np.outer(self.rest[open_queries], np.linalg.norm(turned[:, HEAD:], axis=1))
        near = bound >= (self.least - slack)[open_queries, None]
        rows, columns = open_queries[near.any(axis=1)], np.flatnonzero(near.any(axis=0))
        if not len(rows):
            return
        exact = np.float64 if self.length.max() * lengths.max() < 2**53 else np.int64
        scores = (self.queries[rows].astype(exact) @ candidates[columns].astype(exact).T).astype(np.int64)
        enters = (scores >= self.least[rows, None]) & (ids[columns] != self.ids[rows, None])
        at, of = np.nonzero(enters)
        self.keep(np.column_stack([rows[at], scores[at, of], ids[columns[of]]]))

    def keep(self, new: np.ndarray) -> None:
        found = np.concatenate([self.found, new])
        found = found[np.lexsort((found[:, 2], -found[:, 1], found[:, 0]))]
        first = np.searchsorted(found[:, 0], found[:, 0])
        place = np.arange(len(found)) - first
        self.found = found[place < self.k]
        last = found[place == self.k - 1]
        self.least[last[:, 0]] = np.maximum(self.least[last[:, 0]], last[:, 1])


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """query_id, rank, vec_id and score of the ``k`` best candidates of every query.

    Both tables hold usable vectors; a query is not its own candidate.
    """
    width = vectors.agg(F.max(F.size("embedding"))).first()[0] or 1
    length = F.sqrt(F.aggregate(
        "embedding", F.lit(0.0), lambda total, x: total + F.pow(F.floor(x.cast("double") * SCALE).cast("double"), F.lit(2.0))))
    by_length = staged(
        vectors.withColumn("length", length).repartitionByRange(F.desc("length"), "vec_id")
        .sortWithinPartitions(F.desc("length"), "vec_id"), "vectors-by-length")
    sample = quantised(
        vectors.orderBy(F.xxhash64("vec_id")).limit(ROTATION_SAMPLE).toPandas()["embedding"], width)
    rotation = np.linalg.svd(sample.T @ sample)[0]
    longest = by_length.orderBy(F.desc("length"), "vec_id").limit(FIRST_SCORED).toPandas()
    first_ids, first = longest["vec_id"].to_numpy(np.int64), quantised(longest["embedding"], width)

    def search(block: pd.DataFrame) -> DataFrame:
        best = Best(block["vec_id"].to_numpy(np.int64), quantised(block["embedding"], width), rotation, k)
        if len(block) and len(first):
            best.offer(first_ids, first, rotation)
        best.found = best.found[:0]
        shared = by_length.sparkSession.sparkContext.broadcast((best, rotation))

        def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            best, rotation = shared.value
            best = Best(best.ids, best.queries, rotation, k)
            best.least = shared.value[0].least.copy()
            for batch in batches:
                for start in range(0, len(batch) if len(best.ids) else 0, CHUNK):
                    part = batch[start:start + CHUNK]
                    best.offer(part["vec_id"].to_numpy(np.int64), quantised(part["embedding"], width), rotation)
            query, score, candidate = best.found.T
            yield pd.DataFrame({"query_id": best.ids[query], "vec_id": candidate, "score": score})

        return by_length.select("vec_id", "embedding").mapInPandas(scan, "query_id long, vec_id long, score long")

    return ranked(search_in_blocks(queries, search), k)


def nearest_quantised(spark: SparkSession, folder: str, every: int = 50, k: int = 5) -> DataFrame:
    """The ``k`` highest integer inner products of every vector whose id is divisible by ``every``."""
    vectors = usable_vectors(table(spark, folder, "embeddings"))
    return top_inner_products(vectors, vectors.where(F.col("vec_id") % every == 0), k)
