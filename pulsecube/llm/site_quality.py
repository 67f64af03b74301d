"""Document quality from a text classifier and the record of the site a document comes from.

The words of labelled texts are counted per class in one half of the training
rows; the mean log ratio of a text's distinct words is one measure, beside
surface measures such as repetition and symbols. A logistic regression fitted
to the other half weighs them and gives each document's evidence, as log odds
without the prior of its training labels. Sites form a
hierarchy (host, then path). Each site's share of good documents is estimated
from all its documents and shrunk towards the level above, down to the global
share; how strongly follows from how much sites of that level really differ.
A document's score combines its evidence with its site's share, in which the
document itself does not count.

Texts are read whole. Null and empty texts carry no evidence, so their site
decides. Null site names are sites of their own. Without usable labels of
both kinds in the second half no text carries evidence, and every document
scores 0.5 or more. A fifth of the labels is held out from training.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsecube.llm.staging import frugal, small_side, staged, table
from pulsecube.llm.toxicity import held_out
from pulsecube.llm.words import word_hashes

SITE_LEVELS = ("source", "lang")
TRAINING_ROWS = 20_000
MOST_EVIDENCE = 12.0
WORD_BITS = 16
PRIOR_TEXTS = 2.0
MEASURES = 9

_BYTES = np.arange(256)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_LOWER = (_BYTES >= 97) & (_BYTES <= 122)
_OTHER_SCRIPT = _BYTES >= 128
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_BLANK = _BYTES <= 32
_SENTENCE = np.isin(_BYTES, list(b".,;:?'\"()-"))
_SYMBOL = ~(_UPPER | _LOWER | _OTHER_SCRIPT | _DIGIT | _BLANK | _SENTENCE)


def distinct_words(text: str | None) -> np.ndarray:
    """Distinct numbers below 2**WORD_BITS of the text's words."""
    return np.unique(word_hashes(text, _BLANK) >> np.uint64(64 - WORD_BITS)).astype(np.int32)


def text_measures(text: str | None, ratios: np.ndarray) -> list[float]:
    """Shares of symbols, capitals, digits and punctuation, word repetition, variety, word length, length and word ratio.

    All are 0 for a text without words.
    """
    words = (text or "").split()
    if not words:
        return [0.0] * MEASURES
    counts = np.bincount(np.frombuffer(text.encode("utf-8", "replace"), np.uint8), minlength=256)
    shown = max(1, counts[~_BLANK].sum())
    repeated = sum(map(str.__eq__, words, words[1:]))
    known = ratios[distinct_words(text)]
    return [
        counts[_SYMBOL].sum() / shown, counts[_UPPER].sum() / max(1, counts[_UPPER | _LOWER].sum()),
        counts[_DIGIT].sum() / shown, counts[_SENTENCE].sum() / shown, repeated / len(words),
        len(set(words)) / len(words) ** 0.9, min(shown / len(words), 50.0), math.log(len(words)) + 1,
        float(known.mean()) if len(known) else 0.0,
    ]


def word_ratios(texts: DataFrame) -> np.ndarray:
    """For each hashed word the log of how much more often good texts hold it, drawn to 0 where few texts do."""
    @F.pandas_udf("array<int>")
    def words(column: pd.Series) -> pd.Series:
        return column.map(distinct_words)

    good, total = texts.agg(F.coalesce(F.sum("label"), F.lit(0)), F.count(F.lit(1))).first()
    ratios = np.zeros(1 << WORD_BITS)
    if good not in (0, total):
        counts = (
            texts.select("label", F.explode(words("text")).alias("word"))
            .groupBy("word").agg(F.sum("label").alias("good"), F.count(F.lit(1)).alias("all")).toPandas()
        )
        share = good / total
        of_good = (counts["good"] + PRIOR_TEXTS * share) / good
        of_bad = (counts["all"] - counts["good"] + PRIOR_TEXTS * (1 - share)) / (total - good)
        ratios[counts["word"]] = np.log(of_good / of_bad)
    return ratios


def log_odds(share):
    return F.log(share / (1 - share))


def text_evidence(docs: DataFrame, labels: DataFrame, label: str = "quality", most_rows: int = TRAINING_ROWS):
    """Column with the log odds that ``docs.text`` is good, by its text alone.

    ``most_rows`` bounds the sample of labelled documents that the model is
    fitted to; the sample follows a hash of the document id.
    """
    usable = labels.where(F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("int").alias("label"))
    sample = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows)
    texts = (
        docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
        .select("text", "label", (F.xxhash64("doc_id", F.lit(1)) % 2 == 0).alias("counted"))
        .repartition(docs.sparkSession.sparkContext.defaultParallelism).persist()
    )
    weighed = texts.where(~F.col("counted"))
    good, total = weighed.agg(F.coalesce(F.sum("label"), F.lit(0)), F.count(F.lit(1))).first()
    if good in (0, total):
        texts.unpersist()
        return F.lit(0.0)
    ratios = docs.sparkSession.sparkContext.broadcast(word_ratios(texts.where("counted")))

    @F.pandas_udf("array<double>")
    def measures(column: pd.Series) -> pd.Series:
        return column.map(lambda text: text_measures(text, ratios.value))

    fitted = LogisticRegression(regParam=0.001, maxIter=50).fit(
        weighed.select(array_to_vector(measures("text")).alias("features"), "label"))
    texts.unpersist()
    weights, intercept = fitted.coefficients.toArray(), fitted.intercept - math.log(good / (total - good))

    @F.pandas_udf("double")
    def evidence(columns: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in frugal(columns):
            found = np.array([text_measures(text, ratios.value) for text in texts]).reshape(-1, MEASURES)
            margin = np.clip(found @ weights + intercept, -MOST_EVIDENCE, MOST_EVIDENCE)
            yield pd.Series(np.where(found.any(axis=1), margin, 0.0))

    return evidence("text")


def _shrinkage(rates: DataFrame) -> float:
    """How many documents the level above counts for, by the spread of the sites' shares beyond chance."""
    share = F.col("good") / F.col("docs")
    mean, spread, chance = rates.agg(
        F.avg(share), F.coalesce(F.var_pop(share), F.lit(0.0)), F.avg(share * (1 - share) / F.col("docs"))
    ).first()
    if mean is None or spread <= (chance or 0.0):
        return 1e6
    return min(1e6, max(1.0, mean * (1 - mean) / (spread - chance) - 1))


def site_shares(evidence: DataFrame, levels: tuple[str, ...] = SITE_LEVELS) -> DataFrame:
    """Per site of the lowest level: docs, good, the share of the level above and its weight.

    ``evidence`` has the site columns and ``evidence``.
    """
    chance = 1 / (1 + F.exp(-F.col("evidence")))
    sites = staged(
        evidence.groupBy(*levels).agg(F.count(F.lit(1)).alias("docs"), F.sum(chance).alias("good")), "quality-sites")
    everywhere = sites.agg(((F.sum("good") + 1) / (F.sum("docs") + 2))).first()[0] or 0.5
    above = sites.select(*levels, "docs", "good").withColumn("share", F.lit(everywhere))
    for depth in range(1, len(levels) + 1):
        names = list(levels[:depth])
        rates = sites.groupBy(*names).agg(F.sum("docs").alias("docs"), F.sum("good").alias("good"))
        strength = _shrinkage(rates)
        if depth == len(levels):
            return above.withColumn("strength", F.lit(strength))
        site = rates.select(*[F.col(n).alias(f"of_{n}") for n in names], F.col("docs").alias("all"), F.col("good").alias("fine"))
        same = [F.col(n).eqNullSafe(F.col(f"of_{n}")) for n in names]
        above = above.join(small_side(site), same).withColumn(
            "share", (F.col("fine") + strength * F.col("share")) / (F.col("all") + strength)
        ).select(*levels, "docs", "good", "share")


def with_quality(
    docs: DataFrame, labels: DataFrame, levels: tuple[str, ...] = SITE_LEVELS, columns: Sequence[str] | None = None,
) -> DataFrame:
    """Columns row (the document as a struct), evidence, site_share and score (0 to 1, higher is better).

    ``columns`` are those that row holds (all by default). Every text is
    measured once; its evidence is stored with the row.
    """
    evidence = text_evidence(docs, labels.where(~held_out()))
    kept = [F.col(f"`{c}`") for c in columns or docs.columns]
    rows = staged(
        docs.select(F.struct(*kept).alias("row"), *[F.col(n).alias(f"site_{n}") for n in levels], evidence.alias("evidence")),
        "quality-evidence")
    sites = site_shares(rows.select(*[F.col(f"site_{n}").alias(n) for n in levels], "evidence"), levels)
    joined = rows.join(small_side(sites), [F.col(f"site_{n}").eqNullSafe(F.col(n)) for n in levels])
    own = 1 / (1 + F.exp(-F.col("evidence")))
    others = (F.greatest(F.col("good") - own, F.lit(0.0)) + F.col("strength") * F.col("share")) / (
        F.col("docs") - 1 + F.col("strength"))
    joined = joined.withColumn("site_share", F.least(F.greatest(others, F.lit(1e-6)), F.lit(1 - 1e-6)))
    return joined.select(
        "row", "evidence", "site_share", (1 / (1 + F.exp(-F.col("evidence") - log_odds(F.col("site_share"))))).alias("score"))


def without_low_quality(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """The documents that score at least ``least``, with all their columns."""
    return with_quality(docs, labels).where(F.col("score") >= least).select("row.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, with the parts it is made of and whether its label was held out."""
    scored = with_quality(
        table(spark, folder, "documents"), table(spark, folder, "labels"), columns=("doc_id", *SITE_LEVELS))
    return scored.select(
        "row.doc_id", "row.source", "row.lang", "evidence", "site_share", "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted")).withColumn("held_out", held_out())
