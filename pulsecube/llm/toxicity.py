"""Toxicity scores from a linear classifier over character n-grams scaled by naive Bayes ratios.

A text is the set of its character n-grams (six UTF-8 bytes, lower case,
white space as one space). Each n-gram's value is the logarithm of how much
more often toxic texts contain it than other texts; n-grams that are rare or
hardly tell the classes apart are left out. Texts are scaled to equal length,
so a long text is not toxic by its length, and a logistic regression weighs
the n-grams.

Texts are read whole. Null and empty texts, and texts without any telling
n-gram, get the score of the intercept. Labels that are null are ignored.
With no usable labels of both kinds, every text gets the smoothed share of
toxic labels (0.25 without labels).
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsecube.llm.staging import frugal, table

GRAM_BYTES = 6
HASH_BITS = 18
LEAST_TEXTS = 10
LEAST_RATIO = 1.0
LENGTH = 5.0
TRAINING_ROWS = 12_000
TEXT_BLOCK = 1 << 16

_SPACE = re.compile(r"\s")


def _normal_bytes(text: str) -> Iterator[bytes]:
    """The text in lower case with single spaces, two at each end, in parts that overlap by an n-gram less a byte.

    Texts are cut at white space, so that words are never changed by a cut.
    """
    start, before = 0, b"  "
    while True:
        cut = _SPACE.search(text, start + TEXT_BLOCK)
        end = cut.start() if cut else len(text)
        words = " ".join(text[start:end].lower().split()).encode("utf-8", "replace")
        data = before + words + b" " * (bool(words) + (end == len(text)))
        yield data
        if end == len(text):
            return
        start, before = end, data[1 - GRAM_BYTES:]


def hashed_grams(text: str | None, wanted: np.ndarray | None = None) -> np.ndarray:
    """Sorted distinct numbers below 2**HASH_BITS of the text's n-grams.

    ``wanted`` may say for each number whether it counts. The text is worked
    through in blocks, so a very long one needs little memory of its own.
    """
    found = []
    for data in _normal_bytes(text or ""):
        for start in range(0, max(1, len(data) - GRAM_BYTES + 1), TEXT_BLOCK):
            single = np.frombuffer(data[start:start + TEXT_BLOCK + GRAM_BYTES - 1], np.uint8).astype(np.uint64)
            if len(single) < GRAM_BYTES:
                continue
            pairs = single[:-1] | single[1:] << np.uint64(8)
            grams = pairs[:-4] | pairs[2:-2] << np.uint64(16) | pairs[4:] << np.uint64(32)
            grams *= np.uint64(0x9E3779B97F4A7C15)
            grams = (grams >> np.uint64(64 - HASH_BITS)).astype(np.int64)
            found.append(np.unique(grams if wanted is None else grams[wanted[grams]]))
    if len(found) == 1:
        return found[0]
    return np.unique(np.concatenate(found)) if found else np.empty(0, np.int64)


@dataclass
class NgramModel:
    """Ratio and weight of each hashed n-gram (0: left out) and the intercept."""

    ratios: np.ndarray
    weights: np.ndarray
    intercept: float

    def __post_init__(self):
        self.telling = self.ratios != 0

    def score(self, text: str | None) -> float:
        """Probability that the text is toxic."""
        grams = hashed_grams(text, self.telling)
        values = self.ratios[grams]
        length = math.sqrt(values @ values) or 1.0
        margin = self.intercept + LENGTH * float(values @ self.weights[grams]) / length
        return 1 / (1 + math.exp(-max(-700.0, min(700.0, margin))))


def log_count_ratios(texts: DataFrame) -> np.ndarray:
    """Naive Bayes log-count ratios of the hashed n-grams of ``texts`` (text, label)."""

    @F.pandas_udf("array<int>")
    def distinct_grams(column: pd.Series) -> pd.Series:
        return column.map(lambda text: hashed_grams(text).astype(np.int32))

    counts = (
        texts.select("label", F.explode(distinct_grams("text")).alias("gram"))
        .groupBy("gram").agg(F.sum("label").alias("toxic"), F.count(F.lit(1)).alias("all"))
        .where(F.col("all") >= LEAST_TEXTS).toPandas()
    )
    toxic, clean = np.ones(1 << HASH_BITS), np.ones(1 << HASH_BITS)
    toxic[counts["gram"]] += counts["toxic"]
    clean[counts["gram"]] += counts["all"] - counts["toxic"]
    of = texts.agg(F.sum("label"), F.count(F.lit(1))).first()
    ratios = np.log(toxic / (of[0] + 2)) - np.log(clean / (of[1] - of[0] + 2))
    seen = np.zeros(1 << HASH_BITS, bool)
    seen[counts["gram"]] = True
    ratios[~seen | (np.abs(ratios) < LEAST_RATIO)] = 0
    return ratios


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", most_rows: int = TRAINING_ROWS) -> NgramModel:
    """Fit the classifier to the labelled texts.

    ``most_rows`` bounds the sample of labelled documents the model is fitted
    to. The sample follows a hash of the document id.
    """
    usable = labels.where(F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("int").alias("label"))
    sample = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows)
    texts = (
        docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "label")
        .repartition(docs.sparkSession.sparkContext.defaultParallelism).persist()
    )
    toxic, total = texts.agg(F.coalesce(F.sum("label"), F.lit(0)), F.count(F.lit(1))).first()
    if toxic in (0, total):
        texts.unpersist()
        share = (toxic + 0.5) / (total + 2)
        return NgramModel(np.zeros(1 << HASH_BITS), np.zeros(1 << HASH_BITS), math.log(share / (1 - share)))

    ratios = log_count_ratios(texts)
    kept = np.flatnonzero(ratios)
    place = np.zeros(1 << HASH_BITS, np.int32)
    place[kept] = np.arange(len(kept))

    telling = ratios != 0

    @F.udf(VectorUDT())
    def features(text):
        grams = hashed_grams(text, telling)
        values = ratios[grams]
        return SparseVector(len(kept) + 1, place[grams], values * LENGTH / (math.sqrt(values @ values) or 1.0))

    balance = F.when(F.col("label") == 1, F.lit((total - toxic) / toxic)).otherwise(1.0)
    fitted = LogisticRegression(
        regParam=0.005, standardization=False, maxIter=40, weightCol="weight"
    ).fit(texts.select(features("text").alias("features"), "label", balance.alias("weight")))
    texts.unpersist()
    weights = np.zeros(1 << HASH_BITS)
    weights[kept] = fitted.coefficients.toArray()[:-1]
    return NgramModel(ratios, weights, fitted.intercept)


def toxicity(docs: DataFrame, model: NgramModel):
    """Column of toxicity scores of ``docs.text``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(columns: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in frugal(columns):
            yield texts.map(shared.value.score).astype(float)

    return score("text")


def held_out():
    """Whether a document is kept from training, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def scored(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: doc_id, held_out, score and predicted (1 from a score of 0.5)."""
    model = train(docs, labels.where(~held_out()))
    return (
        docs.withColumn("toxicity_score", toxicity(docs, model))
        .select("doc_id", held_out().alias("held_out"), F.col("toxicity_score").alias("score"))
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
    )


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are not predicted toxic, with all their columns."""
    model = train(docs, labels.where(~held_out()))
    return docs.where(toxicity(docs, model) < 0.5)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, with whether it was held out from training."""
    return scored(table(spark, folder, "documents"), table(spark, folder, "labels"))
