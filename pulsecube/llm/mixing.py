"""Mixing document sources to target weights by weighted fair queueing.

Every source is a queue of shuffled documents. A document's virtual finish
time is the number of words its source has sent up to and including it,
divided by the source's weight. Sending all queues in order of finish time
and stopping at the word budget gives each source words in proportion to its
weight; a source that runs dry leaves its share to the others. Sources may
repeat: a queue holds ``repeats`` passes over its documents.

All sums over a source or over the whole mix are taken in two steps (totals
per bucket, then rows inside a bucket), so no task ever holds a whole source.
Everything runs as DataFrame operations.

Null or empty texts have size 0 and are never taken. Rows without a source
form a source of their own, ordered last. Repeated rows are mixed as separate
documents that finish together. An empty table gives an empty result.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsecube.llm.staging import small_side, staged, table

WORD = r"[^\x20\x09-\x0D]+"
SOURCE_WEIGHTS = (5, 2, 1)
REPEATS = 3
BUCKET_ROWS = 50_000


def word_count(text: str = "text"):
    """Number of words in a text column; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = SOURCE_WEIGHTS,
                   repeats: int = REPEATS, share: float = 1.0) -> DataFrame:
    """Per source its total size, weight and target words.

    ``sizes`` has one row per source and size with a count of documents. The
    targets share ``share`` of all words by weight; a source stops at
    ``repeats`` times its size and the excess goes to the others by weight.
    Sources full at the lowest words-per-weight are settled first, so the
    common level is the highest that any prefix of full sources leaves.
    """
    totals = sizes.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighted = totals.withColumn(
        "weight", F.get(cycle, (F.row_number().over(by_name) - 1) % len(weights))
    ).withColumn("cap", F.col("source_size") * float(repeats))
    fill_order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = fill_order.rowsBetween(Window.unboundedPreceding, -1)
    onwards = fill_order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (
        F.sum("source_size").over(everything) * share - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    ) / F.sum("weight").over(onwards)
    return (
        weighted.withColumn("own_level", level)
        .withColumn("level", F.max("own_level").over(everything))
        .withColumn("target", F.least("cap", F.col("level") * F.col("weight")))
        .select("source", "source_size", "weight", "target", "level")
    )


def mix(docs: DataFrame, weights: tuple[int, ...] = SOURCE_WEIGHTS, repeats: int = REPEATS,
        share: float = 1.0, seed: int = 17) -> DataFrame:
    """One row per document: doc_id, source, size, source_size, target, passes and taken.

    ``passes`` says how often the mix takes the document and ``taken`` is
    ``passes * size``. ``docs`` needs doc_id, text and source.
    """
    sizes = staged(
        docs.select("doc_id", "source", word_count().alias("size"))
        .groupBy("doc_id", "source", "size").agg(F.count(F.lit(1)).alias("copies")),
        "mix-sizes",
    )
    targets = staged(source_targets(sizes, weights, repeats, share), "mix-targets")
    facts = targets.agg(F.max("level"), F.sum("source_size")).first()
    level, words = facts[0] or 0.0, facts[1] or 0
    buckets = math.ceil(sizes.count() / BUCKET_ROWS) or 1

    shuffled = (
        sizes.join(small_side(targets), sizes["source"].eqNullSafe(targets["source"])).drop(targets["source"])
        .withColumn("draw", F.xxhash64("doc_id", F.lit(seed)))
        .withColumn("bucket", F.pmod(F.shiftright("draw", 32), F.lit(buckets)))
    )
    load = F.col("size") * F.col("copies")
    bucket_words = shuffled.groupBy("source", "bucket").agg(F.sum(load).alias("bucket_words"))
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = bucket_words.select(
        F.col("source").alias("of_source"), F.col("bucket").alias("of_bucket"),
        F.coalesce(F.sum("bucket_words").over(earlier), F.lit(0)).alias("words_before"),
    )
    in_bucket = Window.partitionBy("source", "bucket").orderBy("draw", "doc_id", "size")
    queued = staged(
        shuffled.withColumn("sent", F.sum(load).over(in_bucket))
        .join(small_side(offsets),
              F.col("source").eqNullSafe(F.col("of_source")) & (F.col("bucket") == F.col("of_bucket")))
        .withColumn("sent", F.col("sent") + F.col("words_before"))
        .drop("of_source", "of_bucket", "words_before", "draw", "bucket"),
        "mix-queues",
    )
    finishes = F.array(*[
        (F.col("sent") + F.col("source_size") * turn) / F.col("weight") for turn in range(repeats)
    ])
    queued = queued.withColumn("finishes", finishes)
    last = _last_finish(queued, words * share, level, buckets)
    passes = F.when(F.col("size") > 0, F.size(F.filter("finishes", lambda f: f <= last))).otherwise(0)
    return (
        queued.withColumn("passes", passes)
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
        .select("doc_id", "source", "size", "source_size", "target", "passes",
                (F.col("passes") * F.col("size")).alias("taken"))
    )


def _last_finish(queued: DataFrame, budget: float, level: float, buckets: int) -> float:
    """The finish time of the last document within the budget, over all queues in finish order.

    Finish times are cut into ranges of equal width. Range totals show which
    range crosses the budget, and only that one is sorted. Ranges far beyond
    the common level count as one, since the budget ends near it.
    """
    step = level / buckets or 1.0
    sent = (
        queued.where("size > 0")
        .select(F.explode("finishes").alias("finish"), (F.col("size") * F.col("copies")).alias("words"))
        .withColumn("slot", F.least(F.floor(F.col("finish") / step), F.lit(2 * buckets)))
    )
    running = Window.orderBy("slot")
    crossing = (
        sent.groupBy("slot").agg(F.sum("words").alias("words"), F.max("finish").alias("finish"))
        .withColumn("sent", F.sum("words").over(running))
        .select(
            F.min(F.when(F.col("sent") > budget, F.struct("slot", (F.col("sent") - F.col("words")).alias("before")))),
            F.max("finish"),
        ).first()
    )
    if crossing[0] is None:
        return crossing[1] if crossing[1] is not None else -1.0
    slot, before = crossing[0]
    within = (
        sent.where(F.col("slot") == slot)
        .withColumn("sent", F.sum("words").over(Window.orderBy("finish")) + before)
        .where(F.col("sent") <= budget).agg(F.max("finish")).first()[0]
    )
    # Nothing of this range fits: everything before it was sent.
    return within if within is not None else math.nextafter(slot * step, -math.inf)


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The documents of the mix with all their columns, each as often as the mix takes it."""
    chosen = mix(docs, **settings).where("passes > 0").select("doc_id", "source", "size", "passes").distinct()
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    picked = rows.join(
        chosen,
        F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & F.col("row.source").eqNullSafe(F.col("source"))
        & (word_count("row.text") == F.col("size")),
    )
    return picked.select("row", F.explode(F.sequence(F.lit(1), F.col("passes")))).select("row.*")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    return mix(table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "passes"
    )
