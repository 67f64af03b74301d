"""What the vector searches share: usable rows, query blocks and the final ranking."""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsecube.llm.staging import staged

QUERY_BLOCK = 4096


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding of the rows that can be searched, one per id.

    Rows without an id, and vectors that are null, empty or hold a null or
    non-finite component, take no part. If rows share an id, the smallest of
    their vectors stands for it.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return staged(
        vectors.select("vec_id", "embedding")
        .where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite)
        .groupBy("vec_id").agg(F.min("embedding").alias("embedding")),
        "vectors",
    )


def matrix(embeddings: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows of doubles; shorter ones are filled up with zeros."""
    rows = np.zeros((len(embeddings), width))
    for at, each in enumerate(embeddings):
        rows[at, :len(each)] = each
    return rows


def search_in_blocks(queries: DataFrame, search: Callable[[pd.DataFrame], DataFrame]) -> DataFrame:
    """The union of ``search`` over blocks of at most about ``QUERY_BLOCK`` queries.

    Each block is small enough to be sent to every task, however many queries
    there are.
    """
    blocks = math.ceil(queries.count() / QUERY_BLOCK) or 1
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks))
    return reduce(DataFrame.union, (search(queries.where(block == at).toPandas()) for at in range(blocks)))


def ranked(found: DataFrame, most: int) -> DataFrame:
    """The ``most`` best rows of each query: highest score first, ties to the smaller vec_id."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).select(
        "query_id", "rank", "vec_id", "score")
