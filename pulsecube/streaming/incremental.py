"""Streaming jobs that keep daily figures current as events arrive.

Each stream is read with its declared schema by Spark's file source. Every
micro-batch is reduced with ``foreachBatch`` to partial aggregates at the
finest grain the final figures need (for exact distinct users: per day and
user) and written to a folder named after the batch id. Spark's checkpoint
records which files each batch read, so after a stop or a failure a batch is
re-run with the same id and the same rows, and its folder is overwritten:
nothing is lost or counted twice.

No watermark is used, on purpose: a row that arrives after later days have
been seen still belongs to its own day, and the figures of that day change
when it arrives. The final figures are an ordinary batch aggregation over all
partial aggregates, re-aggregated per key, so reading them is as cheap as the
partials are small.

A long-running stream leaves one folder per batch. ``compact`` merges the
finished batches into a snapshot folder named after the last batch it holds;
reads then take the newest finished snapshot and only the batch folders after
it, so neither the listing nor the re-aggregation grows with the number of
batches already merged. Batch folders are never deleted by the library.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pulsecube.functions.dates import day_of, seconds_between
from pulsecube.functions.numeric import round_half_even, safe_ratio
from pulsecube.operators.activity import (
    DEMOGRAPHIC_DIMENSIONS,
    CONTRIBUTION_MEASURES,
    feed_contributions,
    message_contributions,
    partner_level,
)
from pulsecube.operators.app_report import feed_groups, message_groups, pair_feed_with_messages
from pulsecube.operators.cube import segment_totals, stack_slices
from pulsecube.operators.messenger import message_kpi_from_pairs, message_pairs
from pulsecube.schemas import FEED_ACTIONS_SCHEMA, MESSAGE_ACTIONS_SCHEMA, MESSAGE_ANSWERS_SCHEMA
from pulsecube.sources.tables import reject_unusable
from pulsecube.sources.workspace import child_names, is_directory, path_exists


@dataclass(frozen=True)
class PartialAggregate:
    """A stream reduced batch by batch to partial aggregates below ``folder``.

    ``reduce`` turns a batch of source rows into partial aggregates; applying
    it to the union of several batches' outputs must give the same totals
    (sums and counts re-aggregated by the same keys), which is what ``read``
    relies on.
    """

    source: str  # a folder of Parquet files, or a single Parquet file
    schema: T.StructType
    reduce: Callable[[DataFrame], DataFrame]
    folder: str
    max_files_per_trigger: int | None = None
    # Summed columns of the partial aggregates; every other column is a key.
    measures: tuple[str, ...] = ()

    @property
    def parts(self) -> str:
        return f"{self.folder}/parts"

    @property
    def checkpoint(self) -> str:
        return f"{self.folder}/checkpoint"

    @property
    def snapshots(self) -> str:
        return f"{self.folder}/snapshots"

    def part_schema(self, spark: SparkSession) -> T.StructType:
        empty = spark.createDataFrame([], self.schema)
        return self.reduce(reject_unusable(empty)).schema

    def start(self, spark: SparkSession, available_now: bool = True) -> StreamingQuery:
        """Start (or resume) the stream; with ``available_now`` it stops when caught up."""
        reader = spark.readStream.schema(self.schema)
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_trigger)
        if is_directory(spark, self.source):
            stream = reader.parquet(self.source)
        else:
            parent, name = self.source.rstrip("/").rsplit("/", 1)
            stream = reader.option("pathGlobFilter", name).parquet(parent)
        stream = reject_unusable(stream)
        parts, reduce = self.parts, self.reduce

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            reduce(batch).write.mode("overwrite").parquet(f"{parts}/batch_id={batch_id}")

        writer = stream.writeStream.foreachBatch(write_batch).option(
            "checkpointLocation", self.checkpoint
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
            processingTime="1 minute"
        )
        return writer.start()

    def _latest_snapshot(self, spark: SparkSession) -> int | None:
        """Last batch id held by the newest finished snapshot."""
        held = [
            int(name.split("=", 1)[1])
            for name in child_names(spark, self.snapshots)
            if name.startswith("through=")
        ]
        for batch in sorted(held, reverse=True):
            if path_exists(spark, f"{self.snapshots}/through={batch}/_SUCCESS"):
                return batch
        return None

    def _finished_batches(self, spark: SparkSession, after: int | None) -> list[int]:
        """Ids of the batches after ``after`` whose output is completely written."""
        ids = sorted(
            int(name.split("=", 1)[1])
            for name in child_names(spark, self.parts)
            if name.startswith("batch_id=")
        )
        return [
            b for b in ids
            if (after is None or b > after) and path_exists(spark, f"{self.parts}/batch_id={b}/_SUCCESS")
        ]

    def _partials(self, spark: SparkSession, through: int | None, batches: list[int]) -> DataFrame:
        schema = self.part_schema(spark)
        frames = []
        if through is not None:
            frames.append(spark.read.schema(schema).parquet(f"{self.snapshots}/through={through}"))
        if batches:
            paths = [f"{self.parts}/batch_id={b}" for b in batches]
            frames.append(spark.read.schema(schema).parquet(*paths))
        if not frames:
            return spark.createDataFrame([], schema)
        out = frames[0]
        for frame in frames[1:]:
            out = out.unionByName(frame)
        return out.select(*schema.names)

    def read(self, spark: SparkSession) -> DataFrame:
        """All partial aggregates written so far: the newest snapshot and the batches after it."""
        through = self._latest_snapshot(spark)
        return self._partials(spark, through, self._finished_batches(spark, through))

    def pending_batches(self, spark: SparkSession) -> int:
        """Number of finished batches not yet merged into a snapshot."""
        return len(self._finished_batches(spark, self._latest_snapshot(spark)))

    def compact(self, spark: SparkSession) -> int | None:
        """Merge the newest snapshot and the finished batches after it into a new snapshot.

        Returns the last batch id the newest snapshot holds. A batch that is
        replayed after a failure rewrites the same rows into its own folder,
        which reads skip once a snapshot holds it, so nothing is counted twice.
        """
        if not self.measures:
            raise ValueError("compaction needs the summed columns of the partial aggregates")
        through = self._latest_snapshot(spark)
        batches = self._finished_batches(spark, through)
        if not batches:
            return through
        partials = self._partials(spark, through, batches)
        keys = [c for c in partials.columns if c not in self.measures]
        merged = partials.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in self.measures])
        merged.select(*partials.columns).write.mode("overwrite").parquet(
            f"{self.snapshots}/through={batches[-1]}"
        )
        return batches[-1]


def run_until_caught_up(spark: SparkSession, *streams: PartialAggregate) -> None:
    """Process everything currently available in the given streams, then stop."""
    queries = [s.start(spark, available_now=True) for s in streams]
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


# Feed KPIs ----------------------------------------------------------------

def _feed_user_partials(batch: DataFrame) -> DataFrame:
    return batch.groupBy(day_of("time").alias("event_date"), "user_id").agg(
        F.count_if(F.col("action") == "view").alias("views"),
        F.count_if(F.col("action") == "like").alias("likes"),
    )


def feed_kpi_stream(source: str, folder: str, max_files_per_trigger: int | None = None) -> PartialAggregate:
    """Feed events reduced to views and likes per day and user."""
    return PartialAggregate(
        source, FEED_ACTIONS_SCHEMA, _feed_user_partials, folder, max_files_per_trigger, ("views", "likes")
    )


def feed_kpi_current(spark: SparkSession, stream: PartialAggregate) -> DataFrame:
    """Per-day DAU, views, likes and CTR from everything the stream has read."""
    users = stream.read(spark).groupBy("event_date", "user_id").agg(
        F.sum("views").alias("views"), F.sum("likes").alias("likes")
    )
    daily = users.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("dau"), F.sum("views").alias("views"), F.sum("likes").alias("likes")
    )
    return daily.withColumn("ctr", safe_ratio("likes", "views"))


# Messenger KPIs -----------------------------------------------------------

def message_kpi_stream(source: str, folder: str, max_files_per_trigger: int | None = None) -> PartialAggregate:
    """Message events reduced to message counts per day, sender and receiver."""
    return PartialAggregate(source, MESSAGE_ACTIONS_SCHEMA, message_pairs, folder, max_files_per_trigger, ("n",))


def message_kpi_current(spark: SparkSession, stream: PartialAggregate) -> DataFrame:
    """Daily messenger KPIs from everything the stream has read."""
    pairs = stream.read(spark).groupBy("event_date", "user_id", "reciever_id").agg(
        F.sum("n").alias("n")
    )
    return message_kpi_from_pairs(pairs)


# Activity cube ------------------------------------------------------------

def _feed_partner_partials(batch: DataFrame) -> DataFrame:
    return partner_level(feed_contributions(batch), list(DEMOGRAPHIC_DIMENSIONS))


def _message_partner_partials(batch: DataFrame) -> DataFrame:
    return partner_level(message_contributions(batch), list(DEMOGRAPHIC_DIMENSIONS))


def activity_cube_stream(
    feed_source: str, message_source: str, folder: str, max_files_per_trigger: int | None = None
) -> tuple[PartialAggregate, PartialAggregate]:
    """Both event streams reduced to partner-level activity per day and user segment."""
    return (
        PartialAggregate(feed_source, FEED_ACTIONS_SCHEMA, _feed_partner_partials, f"{folder}/feed",
                         max_files_per_trigger, CONTRIBUTION_MEASURES),
        PartialAggregate(message_source, MESSAGE_ACTIONS_SCHEMA, _message_partner_partials,
                         f"{folder}/messages", max_files_per_trigger, CONTRIBUTION_MEASURES),
    )


def activity_cube_current(
    spark: SparkSession, streams: tuple[PartialAggregate, PartialAggregate]
) -> DataFrame:
    """The activity cube of every event day from everything both streams have read."""
    seg = list(DEMOGRAPHIC_DIMENSIONS)
    partials = streams[0].read(spark).unionByName(streams[1].read(spark))
    keys = ["event_date", "user_id", *seg, "partner"]
    pairs = partials.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in CONTRIBUTION_MEASURES])
    return stack_slices(segment_totals(pairs, seg), seg)


# App report rows ----------------------------------------------------------

def _feed_group_partials(batch: DataFrame) -> DataFrame:
    return feed_groups(batch).drop("ctr")


def app_user_daily_stream(
    feed_source: str, message_source: str, folder: str, max_files_per_trigger: int | None = None
) -> tuple[PartialAggregate, PartialAggregate]:
    """Feed groups and message groups of the app report, reduced batch by batch."""
    return (
        PartialAggregate(feed_source, FEED_ACTIONS_SCHEMA, _feed_group_partials, f"{folder}/feed",
                         max_files_per_trigger, ("views", "likes")),
        PartialAggregate(message_source, MESSAGE_ACTIONS_SCHEMA, message_groups, f"{folder}/messages",
                         max_files_per_trigger, ("messages",)),
    )


def app_user_daily_current(
    spark: SparkSession, streams: tuple[PartialAggregate, PartialAggregate]
) -> DataFrame:
    """Report rows over every event day from everything both streams have read."""
    feeds = streams[0].read(spark).groupBy("day", "user_id", "os", "gender", "country", "source").agg(
        F.sum("views").alias("views"), F.sum("likes").alias("likes")
    )
    feeds = feeds.withColumn("ctr", round_half_even(safe_ratio("likes", "views"), 2))
    messages = streams[1].read(spark).groupBy("day", "user_id", "country", "source").agg(
        F.sum("messages").alias("messages")
    )
    return pair_feed_with_messages(feeds, messages)


# Reply times --------------------------------------------------------------

def _distinct_messages(batch: DataFrame) -> DataFrame:
    return batch.groupBy("user_id", "reciever_id", "time").agg(F.count(F.lit(1)).alias("n"))


def reply_times_stream(
    message_source: str, answer_source: str, folder: str, max_files_per_trigger: int | None = None
) -> tuple[PartialAggregate, PartialAggregate]:
    """Messages and answers, each reduced to its distinct rows."""
    return (
        PartialAggregate(message_source, MESSAGE_ACTIONS_SCHEMA, _distinct_messages, f"{folder}/messages",
                         max_files_per_trigger, ("n",)),
        PartialAggregate(answer_source, MESSAGE_ANSWERS_SCHEMA, _distinct_messages, f"{folder}/answers",
                         max_files_per_trigger, ("n",)),
    )


def reply_times_current(spark: SparkSession, streams: tuple[PartialAggregate, PartialAggregate]) -> DataFrame:
    """Every answer read so far with the message it belongs to and the seconds between them.

    That is the latest message the other way at or before the answer's time;
    one that arrives later still counts. Messages and answers of two users
    are brought together in order of time, so no answer meets all messages
    of its pair.
    """
    asked = streams[0].read(spark).where("reciever_id IS NOT NULL").select(
        F.col("user_id").alias("reciever_id"), F.col("reciever_id").alias("user_id"), "time", F.col("time").alias("asked"))
    answers = streams[1].read(spark).select("user_id", "reciever_id", "time").distinct()
    in_order = Window.partitionBy("user_id", "reciever_id").orderBy("time", F.col("asked").isNull())
    latest = F.last("asked", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    both = asked.unionByName(answers, allowMissingColumns=True).withColumn("asked_at", latest)
    return both.where("asked IS NULL").select(
        "user_id", "reciever_id", "time", "asked_at", seconds_between("asked_at", "time").alias("wait_seconds"))
