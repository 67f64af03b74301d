"""The activity cube: per-user measures summed separately along each dimension.

It is not a SQL CUBE. Each dimension (gender label, age band, OS; or country
and source) gives its own slice, and the slices are stacked into one long
table keyed by ``(event_date, merged_by, merge_category)``. There are no
combinations and no grand total. One ``groupingSets`` aggregation gives all slices.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsecube.functions.dates import DateLike, day_of
from pulsecube.operators.activity import (
    acquisition_segment,
    demographic_segment,
    feed_contributions,
    message_contributions,
    partner_level,
)
from pulsecube.operators.profiles import with_profile
from pulsecube.schemas import CUBE_MEASURES


def segment_totals(pairs: DataFrame, dimensions: list[str]) -> DataFrame:
    """Partner-level activity as rows of cube measures, which any slice can sum.

    A row with a partner is one sender-recipient pair; a row without one that
    received messages is one (receiver, segment) key.
    """
    receives = F.col("partner").isNull() & (F.col("recv") > 0)
    return pairs.select(
        "event_date", *dimensions, "views", "likes",
        F.col("recv").alias("messages_recieved"), F.col("sent").alias("messages_sent"),
        receives.cast("long").alias("users_recieved"), F.col("partner").isNotNull().cast("long").alias("users_sent"),
    )


def stack_slices(totals: DataFrame, dimensions: list[str]) -> DataFrame:
    """Sum segment totals by each dimension separately and stack the slices."""
    sets = [["event_date", d] for d in dimensions]
    grouped = totals.groupingSets(sets, "event_date", *dimensions).agg(
        F.grouping_id().alias("_gid"), *[F.sum(m).alias(m) for m in CUBE_MEASURES]
    )
    n = len(dimensions)
    merged_by = None
    category = None
    for i, dim in enumerate(dimensions):
        gid = (1 << n) - 1 - (1 << (n - 1 - i))
        cond = F.col("_gid") == gid
        merged_by = F.when(cond, F.lit(dim)) if merged_by is None else merged_by.when(cond, F.lit(dim))
        value = F.col(dim).cast("string")
        category = F.when(cond, value) if category is None else category.when(cond, value)
    return grouped.select(
        "event_date",
        merged_by.alias("merged_by"),
        category.alias("merge_category"),
        *[F.col(m).cast("long").alias(m) for m in CUBE_MEASURES],
    )


def activity_cube(
    feed: DataFrame,
    messages: DataFrame,
    start: DateLike | None,
    end: DateLike | None,
    segment: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Activity cube for every day from ``start`` through ``end`` (None: open end)."""
    segment = demographic_segment() if segment is None else segment
    seg = list(segment)
    contributions = feed_contributions(feed, start, end, segment).unionByName(
        message_contributions(messages, start, end, segment)
    )
    return stack_slices(segment_totals(partner_level(contributions, seg), seg), seg)


def daily_activity_cube(feed: DataFrame, messages: DataFrame, day: DateLike) -> DataFrame:
    """The activity cube of one day by gender label, age band and OS."""
    return activity_cube(feed, messages, day, day)


def activity_cube_range(
    feed: DataFrame, messages: DataFrame, start: DateLike | None, end: DateLike | None
) -> DataFrame:
    """The daily activity cube of every day of an inclusive range that has events."""
    return activity_cube(feed, messages, start, end)


def activity_cube_country_source(feed: DataFrame, messages: DataFrame, day: DateLike) -> DataFrame:
    """The activity cube of one day with country and acquisition source as dimensions."""
    return activity_cube(feed, messages, day, day, acquisition_segment())


def activity_cube_by_receiver(feed: DataFrame, messages: DataFrame, profiles: DataFrame) -> DataFrame:
    """The activity cube of every day with received messages under the receiver's own profile.

    ``users_recieved`` counts the distinct sender-receiver pairs of the
    receivers in a category.
    """
    segment = demographic_segment()
    seg = list(segment)
    sides = message_contributions(messages).where(F.col("recv") == 0)
    acting = segment_totals(partner_level(feed_contributions(feed).unionByName(sides), seg), seg)
    pairs = messages.where(F.col("reciever_id").isNotNull()).groupBy(
        day_of("time").alias("event_date"), F.col("reciever_id").alias("user_id"), F.col("user_id").alias("writer")
    ).agg(F.count(F.lit(1)).alias("messages"))
    receivers = pairs.groupBy("event_date", "user_id").agg(
        F.sum("messages").alias("messages_recieved"), F.count(F.lit(1)).alias("users_recieved")
    )
    receiving = with_profile(receivers, profiles, seg).select(
        "event_date", *[label.alias(name) for name, label in segment.items()], "messages_recieved", "users_recieved"
    )
    totals = acting.unionByName(receiving, allowMissingColumns=True).fillna(0, list(CUBE_MEASURES))
    return stack_slices(totals, seg)
