"""One spelling per category across both event tables, and each event once.

Spellings are alike if they are equal in Unicode composed form, without white
space at their ends and in lower case. The most frequent one stands for all
that are alike. Only distinct spellings are normalised, which needs Python;
the rows themselves are mapped by joins with the resulting dictionary.
"""

from __future__ import annotations

import unicodedata
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulsecube.operators.workload import tasks_for

CATEGORIES = ("action", "os", "country", "source")


@F.pandas_udf(T.StringType())
def trimmed_nfc(texts: pd.Series) -> pd.Series:
    """Texts in composed form without white space at both ends."""
    return texts.map(lambda text: unicodedata.normalize("NFC", text).strip())


@F.pandas_udf(T.StringType())
def lower(texts: pd.Series) -> pd.Series:
    return texts.map(str.lower)


def spelling_dictionary(*events: DataFrame) -> DataFrame:
    """For each stored text of a category column: category, stored and spelling (null for blank text).

    Spellings are counted over all ``events``; ties go to the smallest by code point.
    Rows are counted per combination of texts first, of which there are few.
    """
    def stored(table: DataFrame) -> DataFrame:
        present = [c for c in CATEGORIES if c in table.columns]
        texts = [F.struct(F.lit(c).alias("category"), F.col(c).alias("stored")) for c in present]
        combined = table.groupBy(*present).agg(F.count(F.lit(1)).alias("rows"))
        return combined.select(F.explode(F.array(*texts)).alias("text"), "rows").select("text.*", "rows").where("stored is not null")

    counts = reduce(DataFrame.union, map(stored, events)).groupBy("category", "stored").agg(F.sum("rows").alias("rows"))
    counts = counts.withColumn("trimmed", trimmed_nfc("stored")).withColumn("alike", lower("trimmed"))
    most = (
        counts.groupBy("category", "alike", "trimmed").agg(F.sum("rows").alias("rows"))
        .groupBy("category", "alike").agg(F.min(F.struct(-F.col("rows"), "trimmed")).getField("trimmed").alias("spelling"))
    )
    return counts.join(most, ["category", "alike"]).select("category", "stored", F.nullif("spelling", F.lit("")).alias("spelling"))


def cleaned(events: DataFrame, dictionary: DataFrame) -> DataFrame:
    """``events`` with the dictionary's spellings, rows that are then equal in all columns kept once."""
    rows = events
    for category in CATEGORIES:
        if category in events.columns:
            known = dictionary.where(F.col("category") == category).select(
                F.col("stored").alias("_stored"), F.col("spelling").alias("_spelling"))
            rows = rows.join(known, F.col(category) == F.col("_stored"), "left").withColumn(
                category, F.col("_spelling")).drop("_stored", "_spelling")
    return rows.select(*events.columns).repartition(tasks_for(events), *events.columns).distinct()
