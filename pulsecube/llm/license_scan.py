"""Licence notices in documents, found by diagonal voting.

Every run of two and of four words in a document is looked up among the runs
of the known notices. A match votes for a diagonal: the place where the notice
would begin. Votes are added up per diagonal as the set of notice positions
they cover, neighbouring diagonals are merged (a word was added or left out),
and a merged span is verified by how much of the notice it covers, each
position once, and by its length.

Phrases such as "mit license" are notices too, but count only where all their
words stand consecutively.

Words are runs of digits, letters a-z and non-ASCII characters, with A-Z in
lower case. Texts are read whole. Null and empty texts have no words and no
labels. Repeated rows each get their own result row, null ids included.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulsecube.llm.staging import small_side, table
from pulsecube.llm.words import run_hashes, word_hashes

NOTICES = Path(__file__).with_name("license_notices.txt")
PHRASES = (("mit", "mit license"), ("apache", "apache license"), ("gpl", "general public license"))
PHRASE_RUN, NOTICE_RUN = 2, 4
SHIFT = 3
LEAST_COVERED = 0.6
LONGEST_SPAN = 1.5
TEXTS_AT_ONCE = 256

_BYTES = np.arange(256)
_SEPARATORS = (_BYTES < 128) & ~((_BYTES >= 0x30) & (_BYTES <= 0x39)) & ~((_BYTES >= 0x61) & (_BYTES <= 0x7A))
_DOCUMENT = 0  # stands for the document itself among its runs


class Notice(NamedTuple):
    """A known text: its label, and whether it is a phrase that must stand word by word."""

    label: str
    text: str
    phrase: bool = False


def known_notices(path: Path = NOTICES) -> list[Notice]:
    """The phrases and the notices of a file, where each notice follows a line ``== label``."""
    parts = (part.partition("\n") for part in ("\n" + path.read_text("utf-8")).split("\n== ")[1:])
    return [*(Notice(label, text, True) for label, text in PHRASES), *(Notice(label.strip(), text) for label, _, text in parts)]


def _word_runs(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, its digest, n_words and the hashes of all its runs, two-word runs first."""
    digest = F.xxhash64("text").alias("digest")

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), TEXTS_AT_ONCE):
                part, sizes, runs = batch.slice(start, TEXTS_AT_ONCE), [], []
                for text in part.column("text"):
                    words = word_hashes(text.as_py(), _SEPARATORS)
                    sizes.append(len(words))
                    runs += [[_DOCUMENT], run_hashes(words, PHRASE_RUN).view(np.int64), run_hashes(words, NOTICE_RUN).view(np.int64)]
                ends = np.cumsum([0, *map(len, runs)])[::3]
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), part.column("digest"), pa.array(sizes, pa.int64()),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(runs).astype(np.int64))),
                ], names=["doc_id", "digest", "n_words", "runs"])

    schema = T.StructType([
        docs.schema["doc_id"], T.StructField("digest", T.LongType()), T.StructField("n_words", T.LongType()),
        T.StructField("runs", T.ArrayType(T.LongType()))])
    return docs.select("doc_id", digest, "text").mapInArrow(emit, schema)


def _positions(spark: SparkSession, notices: Sequence[Notice]) -> DataFrame:
    """A row per run of every notice: run, notice (its number) and at (its place), plus one for documents."""
    rows = [(_DOCUMENT, -1, 0)]
    for number, notice in enumerate(notices):
        runs = run_hashes(word_hashes(notice.text, _SEPARATORS), _width(notice)).view(np.int64)
        rows += [(run, number, at) for at, run in enumerate(runs.tolist())]
    return spark.createDataFrame(rows, "run long, notice int, at int")


def _width(notice: Notice) -> int:
    return PHRASE_RUN if notice.phrase else NOTICE_RUN


def _covered(masks: Sequence[str]) -> Column:
    return sum((F.bit_count(mask) for mask in masks), F.lit(0))


def license_spans(docs: DataFrame, notices: Sequence[Notice]) -> DataFrame:
    """Every span of a document that resembles a notice, and one row (notice -1) for the document itself.

    Columns: doc_id, digest, n_words, copies (equal rows), notice, first_word,
    last_word and share (how much of the notice is covered).
    """
    sizes = [len(word_hashes(n.text, _SEPARATORS)) - _width(n) + 1 for n in notices]
    masks = [f"mask{i}" for i in range(-(-max(sizes, default=1) // 64))]
    known = _positions(docs.sparkSession, notices)
    about = docs.sparkSession.createDataFrame(
        [(number, size, n.phrase) for number, (size, n) in enumerate(zip(sizes, notices))] + [(-1, 1, True)],
        "notice int, size int, phrase boolean")

    runs = _word_runs(docs).select("doc_id", "digest", "n_words", F.posexplode("runs").alias("place", "run"))
    known = known.join(about, "notice")
    pairs = F.greatest(F.col("n_words") - (PHRASE_RUN - 1), F.lit(0))
    place = F.when(F.col("notice") < 0, 0).when(F.col("phrase"), F.col("place") - 1).otherwise(F.col("place") - 1 - pairs)
    key = ["doc_id", "digest", "n_words", "notice"]
    diagonals = (
        runs.join(small_side(known), "run")
        .groupBy(*key, "size", "phrase", (place - F.col("at")).alias("diagonal"))
        .agg(
            F.count(F.lit(1)).alias("copies"), F.min("at").alias("first"), F.max("at").alias("last"),
            *[F.bit_or(F.when(F.shiftright("at", 6) == i, F.expr("shiftleft(1L, at & 63)")).otherwise(F.lit(0).cast("long")))
              .alias(mask) for i, mask in enumerate(masks)])
    )
    by_place = Window.partitionBy(*key).orderBy("diagonal")
    reach = F.when(F.col("phrase"), 0).otherwise(SHIFT)
    apart = F.coalesce((F.col("diagonal") - F.lag("diagonal").over(by_place) > reach).cast("int"), F.lit(1))
    spans = (
        diagonals.withColumn("apart", apart).withColumn("span", F.sum("apart").over(by_place))
        .groupBy(*key, "size", "phrase", "span")
        .agg(
            F.max("copies").alias("copies"), F.min(F.col("diagonal") + F.col("first")).alias("first_word"),
            (F.max(F.col("diagonal") + F.col("last")) + F.when(F.col("phrase"), PHRASE_RUN - 1).otherwise(NOTICE_RUN - 1))
            .alias("last_word"),
            *[F.bit_or(mask).alias(mask) for mask in masks])
    )
    return spans.select(*key, "copies", "size", "phrase", "first_word", "last_word", (_covered(masks) / F.col("size")).alias("share"))


def scan_licenses(docs: DataFrame, notices: Sequence[Notice] | None = None) -> DataFrame:
    """Per document: doc_id, n_words, phrase places, labels and score.

    n_base counts the places of the phrases, first_word and last_word are the
    smallest and largest word at which one starts (words from 0, null without
    one). base_labels holds the phrases' labels, labels also those of verified
    notices; both are distinct and sorted. score is the largest share of a
    notice or phrase that one span covers.
    """
    notices = known_notices() if notices is None else list(notices)
    names = F.array(*[F.lit(n.label) for n in notices], F.lit("")).cast("array<string>")
    label = F.element_at(names, F.col("notice") + 1)
    length = F.col("last_word") - F.col("first_word") + 1
    words = F.col("size") + NOTICE_RUN - 1
    real = F.col("notice") >= 0
    phrase = real & F.col("phrase") & (F.col("share") == 1)
    verified = real & ~F.col("phrase") & (F.col("share") >= LEAST_COVERED) & (length <= LONGEST_SPAN * words)

    def joined(condition: Column) -> Column:
        return F.array_join(F.array_sort(F.collect_set(F.when(condition, label))), ",")

    found = license_spans(docs, notices).withColumn("notice", F.when(real, F.col("notice")).otherwise(-2)).groupBy(
        "doc_id", "digest", "n_words"
    ).agg(
        F.max(F.when(~real, F.col("copies"))).alias("copies"),
        F.count_if(phrase).alias("n_base"),
        F.min(F.when(phrase, F.col("first_word"))).alias("first_word"),
        F.max(F.when(phrase, F.col("first_word"))).alias("last_word"),
        joined(phrase).alias("base_labels"), joined(phrase | verified).alias("labels"),
        F.coalesce(F.max(F.when(real & (~F.col("phrase") | phrase), F.col("share"))), F.lit(0.0)).alias("score"),
    )
    return found.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select(
        "doc_id", "n_words", "n_base", F.col("first_word").cast("long"), F.col("last_word").cast("long"),
        "base_labels", "labels", "score")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licence phrases and notices in every document."""
    return scan_licenses(table(spark, folder, "documents"))
