"""Who is active where: feed users, message senders and their overlap per day.

Both tables are reduced to (day, user) flags and unioned, then aggregated
once per (day, user) and once per day. This replaces joins between the two
tables with two aggregations that pre-aggregate on the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsecube.functions.dates import DateLike, day_of, time_in_days, week_end_sunday, week_start_monday
from pulsecube.functions.numeric import safe_ratio
from pulsecube.operators.workload import tasks_for


def _user_days(feed: DataFrame, messages: DataFrame) -> DataFrame:
    feed_side = feed.select(
        day_of("time").alias("event_date"),
        "user_id",
        F.lit(1).cast("long").alias("feed_rows"),
        F.lit(0).cast("long").alias("sent_rows"),
    )
    sent_side = messages.select(
        day_of("time").alias("event_date"),
        "user_id",
        F.lit(0).cast("long").alias("feed_rows"),
        F.lit(1).cast("long").alias("sent_rows"),
    )
    return feed_side.unionByName(sent_side).groupBy("event_date", "user_id").agg(
        F.sum("feed_rows").alias("feed_rows"), F.sum("sent_rows").alias("sent_rows")
    )


def app_dau_daily(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Distinct feed users, message senders and users active in either, per day."""
    users = _user_days(feed, messages)
    return users.groupBy("event_date").agg(
        F.count_if(F.col("feed_rows") > 0).alias("feed_users"),
        F.count_if(F.col("sent_rows") > 0).alias("senders"),
        F.count(F.lit(1)).alias("active_users"),
    )


def feed_messenger_overlap_daily(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Per day, active users of only the feed, only the messenger (as sender), or both."""
    users = _user_days(feed, messages)
    in_feed = F.col("feed_rows") > 0
    sent = F.col("sent_rows") > 0
    return users.groupBy("event_date").agg(
        F.count_if(in_feed & ~sent).alias("feed_only"),
        F.count_if(sent & ~in_feed).alias("messenger_only"),
        F.count_if(in_feed & sent).alias("both"),
    )


def senders_without_feed_daily(
    feed: DataFrame,
    messages: DataFrame,
    start: DateLike | None = None,
    end: DateLike | None = None,
) -> DataFrame:
    """Users who sent messages on a day without any feed row that day, with their message count."""
    if start is not None or end is not None:
        feed = feed.where(time_in_days(feed, start, end))
        messages = messages.where(time_in_days(messages, start, end))
    users = _user_days(feed, messages)
    return users.where((F.col("sent_rows") > 0) & (F.col("feed_rows") == 0)).select(
        "event_date", "user_id", F.col("sent_rows").alias("messages")
    )


# Days after a cohort day at which feed users are checked for a return.
RETENTION_HORIZONS = (1, 7, 30)


def user_retention_daily(feed: DataFrame, horizons: tuple[int, ...] = RETENTION_HORIZONS) -> DataFrame:
    """Per day: feed users of that day and how many are active again ``k`` days later.

    A user is active on a day with any feed row. The rows are first reduced
    to one per (day, user), then a user's days are brought together. Each
    active day is copied to the days ``0`` and ``k`` before it, tagged with
    the offset, and the copies are aggregated there per (day, user): offset 0 marks a cohort member and offset ``k`` a
    return after ``k`` days. This replaces a self-join of users' active days,
    which would pair every two days of a user, with aggregations. Counts
    for a horizon that reaches past the latest feed day are null, since the
    return cannot be observed yet; the shares are the counts over ``users``.
    """
    offsets = (0, *horizons)
    tasks = tasks_for(feed)
    active = feed.select(day_of("time").alias("day"), "user_id").repartition(tasks, "day", "user_id").distinct()
    tagged = active.repartition(tasks, "user_id").select(
        "user_id",
        "day",
        F.explode(F.array(*[F.lit(k) for k in offsets])).alias("offset"),
    )
    per_user = tagged.groupBy(F.date_sub("day", F.col("offset")).alias("event_date"), "user_id").agg(
        *[F.max(F.col("offset") == F.lit(k)).alias(f"at_{k}") for k in offsets]
    )
    daily = per_user.where(F.col("at_0")).groupBy("event_date").agg(
        F.count(F.lit(1)).alias("users"),
        *[F.count_if(F.col(f"at_{k}")).alias(f"returned_{k}") for k in horizons],
    )
    # The latest feed day is the latest cohort day; ``daily`` has one row per
    # day, so the whole-table window over it is small.
    daily = daily.withColumn("last_day", F.max("event_date").over(Window.partitionBy()))
    last_day = F.col("last_day")
    columns = [F.col("event_date"), F.col("users")]
    for k in horizons:
        observed = F.date_add("event_date", k) <= last_day
        columns.append(F.when(observed, F.col(f"returned_{k}")).alias(f"retained_{k}d"))
    for k in horizons:
        observed = F.date_add("event_date", k) <= last_day
        columns.append(F.when(observed, safe_ratio(f"returned_{k}", "users")).alias(f"retention_{k}d"))
    return daily.select(*columns)


def active_users_rolling_daily(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Per day with activity: users active that day, in the 7 and in the 30 days ending that day.

    Active means a feed row or a sent message, as in ``app_dau_daily``.
    Stickiness is DAU over MAU. WAU (MAU) is null while its 7-day (30-day)
    window starts before the first day with activity, where it would
    undercount.

    Each user's active days are reduced to one row per day; a window over the
    user's days (at most one row per day, so no user's rows grow with the
    table) finds the next active day. An active day then covers the following
    days up to the next active day, at most 29 days on, and each covered day
    gets one row with its distance from the latest active day. Every (day,
    user) pair of the rolling windows is thus counted once, and a user active
    every day yields one row per day instead of one per day and window day.
    """
    days = _user_days(feed, messages).select("event_date", "user_id")
    following = F.lead("event_date").over(Window.partitionBy("user_id").orderBy("event_date"))
    last_covered = F.least(
        F.date_add("event_date", 29),
        F.coalesce(F.date_sub(following, 1), F.date_add("event_date", 29)),
    )
    covered = days.withColumn("last_covered", last_covered).select(
        F.explode(F.sequence(F.lit(0), F.datediff("last_covered", "event_date"))).alias("since"),
        "event_date",
    )
    per_day = covered.groupBy(F.date_add("event_date", F.col("since")).alias("event_date")).agg(
        F.count_if(F.col("since") == 0).alias("dau"),
        F.count_if(F.col("since") < 7).alias("wau"),
        F.count(F.lit(1)).alias("mau"),
    ).where(F.col("dau") > 0)
    # One row per day with activity, so the whole-table window is small.
    first = F.min("event_date").over(Window.partitionBy())
    per_day = per_day.withColumn("first_day", first)
    wau = F.when(F.date_sub("event_date", 6) >= F.col("first_day"), F.col("wau"))
    mau = F.when(F.date_sub("event_date", 29) >= F.col("first_day"), F.col("mau"))
    return per_day.select(
        "event_date",
        "dau",
        wau.alias("wau"),
        mau.alias("mau"),
        safe_ratio(F.col("dau"), mau).alias("stickiness"),
    )


def new_users_daily(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Per day: active users, users active for the first time in the tables, and returning users.

    Active means a feed row or a sent message, as in ``app_dau_daily``; on
    the first day of the tables every active user is new. A user's first day
    is found among that user's days, so both tables are read once.
    """
    first = F.min("event_date").over(Window.partitionBy("user_id"))
    days = _user_days(feed, messages).select("event_date", (F.col("event_date") == first).alias("new"))
    per_day = days.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("active_users"), F.count_if("new").alias("new_users")
    )
    return per_day.select(
        "event_date",
        "active_users",
        "new_users",
        (F.col("active_users") - F.col("new_users")).alias("returning_users"),
        safe_ratio("new_users", "active_users").alias("new_share"),
    )


def user_lifecycle_weekly(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Per week, active users by whether they are new, retained or returned, and users lost since the week before.

    Active means a feed row or a sent message. Weeks without active users
    between the first and the last one appear with zeros.
    """
    weeks = feed.select(week_end_sunday(day_of("time")).alias("week_end"), "user_id").union(
        messages.select(week_end_sunday(day_of("time")), "user_id")
    ).distinct()
    away = F.datediff("week_end", F.lag("week_end").over(Window.partitionBy("user_id").orderBy("week_end")))
    per_week = weeks.withColumn("away", away).groupBy("week_end").agg(
        F.count(F.lit(1)).alias("active_users"),
        F.count_if(F.col("away").isNull()).alias("new_users"),
        F.count_if(F.col("away") == 7).alias("retained_users"),
        F.count_if(F.col("away") > 7).alias("returned_users"),
    )
    # One row per week from here on, so windows over the whole table are small.
    in_order = Window.orderBy("week_end")
    following = F.coalesce(F.date_sub(F.lead("week_end").over(in_order), 7), "week_end")
    filled = per_week.withColumn("following", following).select(
        F.explode(F.expr("sequence(week_end, following, interval 7 days)")).alias("week"), "*")
    counts = [
        F.when(F.col("week") == F.col("week_end"), F.col(c)).otherwise(0).alias(c)
        for c in ("active_users", "new_users", "retained_users", "returned_users")
    ]
    before = F.lag("active_users", 1, 0).over(in_order)
    return filled.select(F.col("week").alias("week_end"), *counts).withColumn(
        "lost_users", before - F.col("retained_users"))


def user_survival_weekly(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Kaplan-Meier survival: the share of users who still use the app after a number of weeks.

    A user's ``weeks`` run from the first to the last week (Monday to Sunday)
    with a feed row or a sent message. Users active in the latest week of the
    tables may stay longer, so they count as at risk up to their weeks but
    not as lost.
    """
    times = feed.select("user_id", "time").unionByName(messages.select("user_id", "time"))
    spans = times.groupBy("user_id").agg(
        week_start_monday(day_of(F.min("time"))).alias("first"), week_start_monday(day_of(F.max("time"))).alias("last"))
    per_span = spans.groupBy((F.datediff("last", "first") / 7).cast("int").alias("weeks"), "last").agg(
        F.count(F.lit(1)).alias("users"))
    # At most one row per pair of weeks from here on, so windows over the whole table are small.
    still = F.col("last") == F.max("last").over(Window.partitionBy())
    counts = per_span.withColumn("still", still).groupBy("weeks").agg(
        F.sum(F.when(F.col("still"), 0).otherwise(F.col("users"))).alias("lost"),
        F.sum(F.when(F.col("still"), F.col("users")).otherwise(0)).alias("still_active"),
    )
    at_risk = F.sum(F.col("lost") + F.col("still_active")).over(Window.orderBy(F.desc("weeks")))
    survival = F.product(1 - F.col("lost") / F.col("at_risk")).over(Window.orderBy("weeks"))
    return counts.withColumn("at_risk", at_risk).select(
        "weeks", "at_risk", "lost", "still_active", survival.alias("survival"))
