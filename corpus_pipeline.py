"""The text corpus pipeline: from raw documents to token ids.

Each stage takes (spark, docs, folder) and works on all documents that the
stage before it kept. ``run`` writes every stage's result to the shared
folder and goes on from the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulsecube.llm import byte_bpe, mixing, ngram_join, site_quality, toxicity
from pulsecube.llm.staging import staged, table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the toxicity classifier accepts."""
    return toxicity.without_toxic(docs, table(spark, folder, "labels"))


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the quality classifier accepts."""
    return site_quality.without_low_quality(docs, table(spark, folder, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return ngram_join.without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents as often as the mix of sources takes them."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with their token ids."""
    return byte_bpe.with_ids(docs, byte_bpe.rank_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("mix", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), f"corpus-{name}")
    return docs
