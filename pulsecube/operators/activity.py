"""Per-user daily activity: feed reactions and messenger traffic.

All message measures come from one scan of the message table. Each message row
is emitted twice with ``inline``: once for its sender (carrying the receiver as
``partner``) and once for its receiver (labelled with the sender's segment,
since the table holds no receiver profile). Grouping these "contribution" rows
by the user segment and partner first, and by the segment afterwards, gives
exact distinct counts with plain partial aggregation: no join between the two
directions, and a hot user is pre-aggregated on the map side before any
shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsecube.functions.dates import DateLike, day_of, time_in_days
from pulsecube.functions.labels import age_band, gender_label

DEMOGRAPHIC_DIMENSIONS = ("gender", "age", "os")
ACQUISITION_DIMENSIONS = ("country", "source")


def demographic_segment() -> dict[str, Column]:
    """Segment of the activity cube: gender label, age band and OS exactly as stored."""
    return {"gender": gender_label("gender"), "age": age_band("age"), "os": F.col("os")}


def acquisition_segment() -> dict[str, Column]:
    """Segment by acquisition: country and source exactly as stored."""
    return {"country": F.col("country"), "source": F.col("source")}

CONTRIBUTION_MEASURES = ("views", "likes", "sent", "recv")


def _in_days(df: DataFrame, start: DateLike | None, end: DateLike | None) -> DataFrame:
    if start is None and end is None:
        return df
    return df.where(time_in_days(df, start, end))


def feed_contributions(
    feed: DataFrame,
    start: DateLike | None = None,
    end: DateLike | None = None,
    segment: Mapping[str, Column] | None = None,
) -> DataFrame:
    """One row per feed event: its day, user, segment and view/like flags."""
    segment = demographic_segment() if segment is None else segment
    rows = _in_days(feed, start, end)
    return rows.select(
        day_of("time").alias("event_date"),
        F.col("user_id"),
        *[expr.alias(name) for name, expr in segment.items()],
        F.lit(None).cast("long").alias("partner"),
        (F.col("action") == "view").cast("long").alias("views"),
        (F.col("action") == "like").cast("long").alias("likes"),
        F.lit(0).cast("long").alias("sent"),
        F.lit(0).cast("long").alias("recv"),
    ).fillna(0, subset=["views", "likes"])


def message_contributions(
    messages: DataFrame,
    start: DateLike | None = None,
    end: DateLike | None = None,
    segment: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Two rows per message: the sender's and the receiver's side.

    The sender side has ``partner`` = receiver and ``sent`` = 1 when the
    receiver is known; the receiver side has the receiver as ``user_id``, the
    sender's segment and ``recv`` = 1. A message without receiver keeps only a
    sender row with zeros, which still makes the sender's segment present.
    """
    segment = demographic_segment() if segment is None else segment
    rows = _in_days(messages, start, end)
    seg_names = list(segment)
    labelled = rows.select(
        day_of("time").alias("event_date"),
        F.col("user_id"),
        F.col("reciever_id"),
        *[expr.alias(name) for name, expr in segment.items()],
    )
    known = F.col("reciever_id").isNotNull()
    sender = F.struct(
        F.col("user_id").alias("uid"),
        F.col("reciever_id").alias("partner"),
        known.cast("long").alias("sent"),
        F.lit(0).cast("long").alias("recv"),
    )
    receiver = F.struct(
        F.col("reciever_id").alias("uid"),
        F.lit(None).cast("long").alias("partner"),
        F.lit(0).cast("long").alias("sent"),
        F.lit(1).cast("long").alias("recv"),
    )
    sides = labelled.select(
        "event_date", *seg_names, F.inline(F.array(sender, receiver))
    ).where(F.col("uid").isNotNull() | (F.col("recv") == 0))
    return sides.select(
        "event_date",
        F.col("uid").alias("user_id"),
        *seg_names,
        "partner",
        F.lit(0).cast("long").alias("views"),
        F.lit(0).cast("long").alias("likes"),
        "sent",
        "recv",
    )


def partner_level(contributions: DataFrame, segment_names: list[str]) -> DataFrame:
    """Contributions summed per (day, user, segment, partner).

    Each (day, user, segment) has at most one row with a null partner, holding
    its feed measures and messages received; rows with a partner hold the
    messages sent to that partner.
    """
    keys = ["event_date", "user_id", *segment_names, "partner"]
    return contributions.groupBy(*keys).agg(
        *[F.sum(m).alias(m) for m in CONTRIBUTION_MEASURES]
    )


def user_level(pairs: DataFrame, segment_names: list[str]) -> DataFrame:
    """Per (day, user, segment): feed measures and the four message measures."""
    keys = ["event_date", "user_id", *segment_names]
    return pairs.groupBy(*keys).agg(
        F.sum("views").alias("views"),
        F.sum("likes").alias("likes"),
        F.sum("recv").alias("messages_recieved"),
        F.sum("sent").alias("messages_sent"),
        F.count_if(F.col("partner").isNull() & (F.col("recv") > 0)).alias("users_recieved"),
        F.count("partner").alias("users_sent"),
    )


def feed_user_daily(feed: DataFrame, day: DateLike) -> DataFrame:
    """Likes and views per user and labelled segment on one day.

    Labels replace raw values before grouping, so one user with ages 20 and 21
    that day gives one row; two devices give two rows. Events with any other
    action still create the row, with zeros.
    """
    rows = feed_contributions(feed, day, day)
    return rows.groupBy("event_date", "user_id", *DEMOGRAPHIC_DIMENSIONS).agg(
        F.sum("likes").alias("likes"), F.sum("views").alias("views")
    )


def message_user_daily(messages: DataFrame, day: DateLike) -> DataFrame:
    """Messages sent, distinct recipients, messages received per user and segment.

    A receiver is segmented by the sender's demographics and counts
    ``users_recieved`` = 1 per segment it was written in.
    """
    seg = list(DEMOGRAPHIC_DIMENSIONS)
    pairs = partner_level(message_contributions(messages, day, day), seg)
    users = user_level(pairs, seg)
    return users.select(
        "event_date", "user_id", *seg,
        "messages_sent", "users_sent", "messages_recieved", "users_recieved",
    )


def user_activity(
    feed: DataFrame,
    messages: DataFrame,
    start: DateLike | None,
    end: DateLike | None,
    segment: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Feed and message measures per (day, user, segment), zero-filled.

    Equivalent to a full outer join of the feed and message per-user tables on
    the segment key with null-safe matching, built instead as a union and one
    aggregation.
    """
    segment = demographic_segment() if segment is None else segment
    seg = list(segment)
    contributions = feed_contributions(feed, start, end, segment).unionByName(
        message_contributions(messages, start, end, segment)
    )
    return user_level(partner_level(contributions, seg), seg)


def user_activity_daily(feed: DataFrame, messages: DataFrame, day: DateLike) -> DataFrame:
    """The input of the activity cube for one day: one zero-filled row per user segment."""
    return user_activity(feed, messages, day, day)


def message_contacts_daily(messages: DataFrame, day: DateLike) -> DataFrame:
    """Per user and day: messages sent and received, people written to and writing.

    Only messages with a known receiver count; demographics are ignored. A
    message to oneself counts in both directions.
    """
    rows = _in_days(messages, day, day).where(F.col("reciever_id").isNotNull())
    pairs = rows.groupBy(
        day_of("time").alias("event_date"), "user_id", "reciever_id"
    ).agg(F.count(F.lit(1)).alias("n"))
    outgoing = F.struct(
        F.col("user_id").alias("uid"),
        F.col("reciever_id").alias("wrote_to"),
        F.lit(None).cast("long").alias("written_by"),
        F.col("n").alias("n_out"),
        F.lit(0).cast("long").alias("n_in"),
    )
    incoming = F.struct(
        F.col("reciever_id").alias("uid"),
        F.lit(None).cast("long").alias("wrote_to"),
        F.col("user_id").alias("written_by"),
        F.lit(0).cast("long").alias("n_out"),
        F.col("n").alias("n_in"),
    )
    sides = pairs.select("event_date", F.inline(F.array(outgoing, incoming)))
    return sides.groupBy("event_date", F.col("uid").alias("user_id")).agg(
        F.sum("n_out").alias("messages_sent"),
        F.count("wrote_to").alias("users_sent"),
        F.sum("n_in").alias("messages_recieved"),
        F.count("written_by").alias("users_recieved"),
    )
