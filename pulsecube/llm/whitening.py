"""Whitening of embeddings: leading principal components, each with unit variance.

Every component c of a vector becomes the integer floor(1024 c) + 100000. Spark
adds up the sums and then the covariance over all vectors. Entries are centred
on the integer nearest their mean before they are multiplied, so the sums are
whole numbers that do not depend on the order of the rows; what is left of the
centring is corrected exactly. Where such sums could pass 2**62 they are taken
as doubles.

The covariance (one row and column per dimension, whatever the number of
vectors) is reduced to tridiagonal form by Householder reflections. Sturm
counts locate its largest eigenvalues by bisection, inverse iteration gives
their vectors, and close eigenvalues' vectors are kept orthogonal. The
components are broadcast to project every vector.

Vectors that are null or hold a null or non-finite entry take no part. Shorter
vectors are filled up with zeros. Repeated rows count each time and all stay;
null ids stay too. Directions without variance give no component, so equal
vectors, a single one or none give no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsecube.llm.staging import table
from pulsecube.llm.vectors import matrix

SCALE, SHIFT = 1024, 100_000
COMPONENTS = 8
ROWS_AT_ONCE = 2048
EXACT = 2**62
NO_VARIANCE = 1e-12


def tridiagonal(symmetric: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal and off-diagonal of an equal-valued tridiagonal matrix, and the reflections that lead to it."""
    rest, reflections = symmetric.astype(float).copy(), []
    diagonal, beside = np.zeros(len(rest)), np.zeros(max(0, len(rest) - 1))
    for at in range(len(diagonal)):
        diagonal[at] = rest[0, 0]
        if at + 1 == len(diagonal):
            break
        column, rest = rest[1:, 0], rest[1:, 1:]
        normal = column.copy()
        beside[at] = -np.copysign(np.linalg.norm(column), column[0])
        normal[0] -= beside[at]
        length = np.linalg.norm(normal)
        normal = normal / length if length else normal
        turned = 2 * (rest @ normal)
        turned -= (turned @ normal) * normal
        rest = rest - np.outer(normal, turned) - np.outer(turned, normal)
        reflections.append(normal)
    return diagonal, beside, reflections


def _below(diagonal: np.ndarray, beside: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """How many eigenvalues lie below each limit: the negative terms of its Sturm sequence."""
    tiny = np.finfo(float).tiny / np.finfo(float).eps
    count, term = np.zeros(len(limits), int), np.ones(len(limits))
    for value, left in zip(diagonal, np.concatenate([[0.0], beside**2])):
        term = value - limits - left / term
        term[np.abs(term) < tiny] = -tiny
        count += term < 0
    return count


def largest_eigenvalues(diagonal: np.ndarray, beside: np.ndarray, most: int) -> np.ndarray:
    """The ``most`` largest eigenvalues of a tridiagonal matrix, falling, by bisection to full precision."""
    size, reach = len(diagonal), np.abs(np.concatenate([[0.0], beside, [0.0]]))
    around = reach[:-1] + reach[1:]
    wanted = size - 1 - np.arange(min(most, size))
    low = np.full(len(wanted), (diagonal - around).min(initial=0.0))
    high = np.full(len(wanted), (diagonal + around).max(initial=0.0)) * (1 + 1e-15) + 1e-300
    while True:
        middle = (low + high) / 2
        if ((middle <= low) | (middle >= high)).all():
            return middle
        under = _below(diagonal, beside, middle) <= wanted
        low, high = np.where(under, middle, low), np.where(under, high, middle)


def _solved(diagonal: np.ndarray, beside: np.ndarray, right: np.ndarray, least: float) -> np.ndarray:
    """The solution of a tridiagonal system by elimination with row exchanges; pivots are at least ``least``."""
    size = len(diagonal)
    main, upper, second = diagonal.tolist(), [*beside.tolist(), 0.0], [0.0] * size
    lower, found = beside.tolist(), right.tolist()
    for at in range(size - 1):
        if abs(lower[at]) > abs(main[at]):
            rows = (lower[at], main[at + 1], upper[at + 1]), (main[at], upper[at], second[at])
            found[at], found[at + 1] = found[at + 1], found[at]
        else:
            rows = (main[at], upper[at], second[at]), (lower[at], main[at + 1], upper[at + 1])
        (pivot, upper[at], second[at]), (under, next_main, next_upper) = rows
        main[at] = pivot if abs(pivot) >= least else least
        factor = under / main[at]
        main[at + 1], upper[at + 1] = next_main - factor * upper[at], next_upper - factor * second[at]
        found[at + 1] -= factor * found[at]
    if abs(main[-1]) < least:
        main[-1] = least
    for at in range(size - 1, -1, -1):
        for ahead, value in ((1, upper[at]), (2, second[at])):
            if at + ahead < size:
                found[at] -= value * found[at + ahead]
        found[at] /= main[at]
    return np.array(found)


def leading_components(symmetric: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their unit eigenvectors as columns."""
    diagonal, beside, reflections = tridiagonal(symmetric)
    values = largest_eigenvalues(diagonal, beside, most)
    norm = max(np.abs(diagonal).max(initial=0.0), np.abs(beside).max(initial=0.0)) or 1.0
    vectors, random = np.zeros((len(diagonal), len(values))), np.random.default_rng(0)
    for at, value in enumerate(values):
        close = vectors[:, :at][:, np.abs(values[:at] - value) <= 1e-3 * norm]
        vector = random.normal(size=len(diagonal))
        for _ in range(5):
            vector = _solved(diagonal - value, beside, vector, np.finfo(float).eps * norm)
            vector /= np.abs(vector).max()
            for _ in range(2):
                vector -= close @ (close.T @ vector)
            vector /= np.linalg.norm(vector)
        vectors[:, at] = vector
    for at in range(len(reflections) - 1, -1, -1):
        normal, part = reflections[at], vectors[at + 1:]
        part -= 2 * np.outer(normal, normal @ part)
    return values, vectors


class Whitening(NamedTuple):
    """What is needed to whiten a vector, and how much variance each component explains."""

    count: int
    sums: np.ndarray  # per dimension, whole numbers
    centre: np.ndarray  # the whole number nearest each mean
    variances: np.ndarray
    components: np.ndarray
    explained: np.ndarray

    def deviations(self, centred: np.ndarray) -> list[int | None]:
        """Sum over dimensions of (n x - S)**2 per vector; None if it does not fit 64 bits.

        Whole numbers wrap around at 2**64, so results below 2**63 are exact
        even if steps on the way are not.
        """
        apart = centred * np.int64(self.count) - (self.sums - self.count * self.centre)
        exact = (apart * apart).sum(axis=1)
        about = ((self.count * (centred - self.offset)) ** 2).sum(axis=1)
        return [value if value >= 0 and near < 1.5 * 2**63 else None for value, near in zip(exact.tolist(), about)]

    @property
    def offset(self) -> np.ndarray:
        return (self.sums - self.count * self.centre) / self.count

    def whitened(self, centred: np.ndarray) -> np.ndarray:
        return (centred - self.offset) @ self.components / np.sqrt(self.variances)


def usable(vectors: DataFrame) -> DataFrame:
    """The rows whose vector is there and has only finite entries."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("embedding").isNotNull() & finite)


def _whole(embeddings: pd.Series, width: int) -> np.ndarray:
    return np.floor(SCALE * matrix(embeddings, width)).astype(np.int64) + SHIFT


def _parts(batches: Iterator[pd.DataFrame], width: int) -> Iterator[np.ndarray]:
    for batch in batches:
        for start in range(0, len(batch), ROWS_AT_ONCE):
            yield _whole(batch["embedding"][start:start + ROWS_AT_ONCE], width)


def _dimension_sums(vectors: DataFrame, width: int) -> pd.DataFrame:
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        count, sums = 0, np.zeros(width, np.int64)
        low, high = np.full(width, np.iinfo(np.int64).max), np.full(width, np.iinfo(np.int64).min)
        for part in _parts(batches, width):
            count, sums = count + len(part), sums + part.sum(axis=0)
            low, high = np.minimum(low, part.min(axis=0)), np.maximum(high, part.max(axis=0))
        if count:
            yield pd.DataFrame({"dimension": range(width), "n": count, "s": sums, "low": low, "high": high})

    return (
        vectors.select("embedding").mapInPandas(add, "dimension int, n long, s long, low long, high long")
        .groupBy("dimension").agg(F.sum("n").alias("n"), F.sum("s").alias("s"), F.min("low").alias("low"), F.max("high").alias("high"))
        .orderBy("dimension").toPandas()
    )


def _products(vectors: DataFrame, width: int, centre: np.ndarray, exact: bool) -> np.ndarray:
    """The sum over all vectors of the products of centred entries, for every pair of dimensions."""
    kind = np.int64 if exact else np.float64

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width, width), kind)
        for part in _parts(batches, width):
            centred = (part - centre).astype(float)
            small = len(part) * np.abs(centred).max() ** 2 < 2**53
            centred = centred if small or not exact else part - centre
            total += (centred.T @ centred).astype(kind)
        for row in range(width if total.any() else 0):
            yield pd.DataFrame({"row": [row], "products": [total[row, row:]]})

    name = "long" if exact else "double"
    added = (
        vectors.select("embedding").mapInPandas(add, f"row int, products array<{name}>")
        .select("row", F.posexplode("products").alias("beyond", "product"))
        .groupBy("row", "beyond").agg(F.sum("product").alias("product")).toPandas()
    )
    products = np.zeros((width, width))
    products[added["row"], added["row"] + added["beyond"]] = added["product"]
    return np.triu(products, 1).T + products


def fit(vectors: DataFrame, most: int = COMPONENTS) -> Whitening | None:
    """Whitening fitted to all of ``vectors`` (usable rows); None if they do not vary."""
    width = vectors.agg(F.max(F.size("embedding"))).first()[0]
    if not width:
        return None
    sums = _dimension_sums(vectors, width)
    count, totals = int(sums["n"][0]), [int(s) for s in sums["s"]]
    centre = np.array([(2 * s + count) // (2 * count) for s in totals])
    apart = int(max((sums["high"] - centre).max(), (centre - sums["low"]).max()))
    offset = np.array([s - count * int(c) for s, c in zip(totals, centre)]) / count
    covariance = _products(vectors, width, centre, count * apart**2 < EXACT) / count - np.outer(offset, offset)
    whole = np.trace(covariance)
    values, components = leading_components(covariance, most)
    kept = values > NO_VARIANCE * max(whole, 1e-300)
    if not kept.any():
        return None
    return Whitening(count, sums["s"].to_numpy(), centre, values[kept], components[:, kept], values[kept] / whole)


def identity_error(vectors: DataFrame, whitening: Whitening) -> float:
    """The largest absolute entry of the whitened vectors' covariance minus the identity."""
    shared, most = vectors.sparkSession.sparkContext.broadcast(whitening), len(whitening.variances)

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((most + 1, most + 1))
        for part in _parts(batches, len(shared.value.centre)):
            found = np.column_stack([np.ones(len(part)), shared.value.whitened(part - shared.value.centre)])
            total += found.T @ found
        yield pd.DataFrame({"at": range(total.size), "part": total.ravel()})

    added = vectors.select("embedding").mapInPandas(add, "at int, part double").groupBy("at").agg(F.sum("part")).orderBy("at")
    moments = np.array([row[1] for row in added.collect()]).reshape(most + 1, most + 1) / whitening.count
    return float(np.abs(moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:]) - np.eye(most)).max())


def whiten(vectors: DataFrame, most: int = COMPONENTS) -> DataFrame:
    """A row per usable vector and component: vec_id, component (from 1), whitened and the figures of the fit.

    n is the number of vectors, deviation the exact sum over dimensions of
    (n x - S)**2 (null if it passes 2**63 - 1), explained the component's share
    of all variance, and identity_error how far the whitened covariance is from
    the identity.
    """
    vectors = usable(vectors.select("vec_id", "embedding"))
    whitening = fit(vectors, most)
    if whitening is None:
        none = "component int, n long, deviation long, whitened double, explained double, identity_error double"
        return vectors.sparkSession.createDataFrame([], f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, {none}")
    error, shared = identity_error(vectors, whitening), vectors.sparkSession.sparkContext.broadcast(whitening)

    @F.pandas_udf("deviation long, whitened array<double>")
    def project(columns: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for embeddings in columns:
            centred = _whole(embeddings, len(shared.value.centre)) - shared.value.centre
            yield pd.DataFrame({
                "deviation": pd.array(shared.value.deviations(centred), "Int64"),
                "whitened": list(shared.value.whitened(centred))})

    explained = F.array(*[F.lit(float(share)) for share in whitening.explained])
    return (
        vectors.select("vec_id", project("embedding").alias("found"))
        .select("vec_id", "found.deviation", F.posexplode("found.whitened").alias("at", "whitened"))
        .select(
            "vec_id", (F.col("at") + 1).alias("component"), F.lit(whitening.count).cast("long").alias("n"), "deviation",
            "whitened", F.element_at(explained, F.col("at") + 1).alias("explained"), F.lit(error).alias("identity_error"))
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The leading whitened components of every embedding."""
    return whiten(table(spark, folder, "embeddings"))
