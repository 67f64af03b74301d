"""When and for how long people use the app: visits, active hours and hourly alerts.

Every query first reduces the events to one row per user and short stretch of
time. What follows grows with users and hours, not with events.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsecube.functions.dates import DateLike, day_of, time_in_days, to_date_value
from pulsecube.operators.profiles import with_profile
from pulsecube.operators.workload import tasks_for

HOURLY_METRICS = ("feed_users", "views", "likes", "senders", "messages")


def _actions(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """One row per event of either table with its user, time and 0/1 flags."""
    def flag(condition: Column | bool) -> Column:
        return F.coalesce(F.lit(condition).cast("long"), F.lit(0))

    from_feed = feed.select(
        "user_id", "time", flag(F.col("action") == "view").alias("views"),
        flag(F.col("action") == "like").alias("likes"), flag(True).alias("feed_rows"), flag(False).alias("messages"),
    )
    from_messages = messages.select(
        "user_id", "time", flag(False).alias("views"), flag(False).alias("likes"),
        flag(False).alias("feed_rows"), flag(True).alias("messages"),
    )
    return from_feed.unionByName(from_messages)


def user_sessions(feed: DataFrame, messages: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Visits per user: neighbouring actions at most ``gap_minutes`` apart belong together.

    Actions in the same stretch of ``gap_minutes`` always do, so they are summed
    first; only these sums are put in order per user.
    """
    measures = ("views", "likes", "messages", "actions")
    stretches = (
        _actions(feed, messages).withColumn("actions", F.lit(1).cast("long"))
        .groupBy("user_id", F.window("time", f"{gap_minutes} minutes").alias("stretch"))
        .agg(F.min("time").alias("first"), F.max("time").alias("last"), *[F.sum(m).alias(m) for m in measures])
    )
    in_order = Window.partitionBy("user_id").orderBy("first")
    pause = F.col("first") - F.lag("last").over(in_order)
    begins = F.coalesce(pause > F.make_dt_interval(mins=F.lit(gap_minutes)), F.lit(True))
    return (
        stretches.withColumn("begins", begins.cast("int"))
        .withColumn("session", F.sum("begins").over(in_order))
        .groupBy("user_id", "session")
        .agg(F.min("first").alias("session_start"), F.max("last").alias("session_end"),
             *[F.sum(m).alias(m) for m in measures])
        .drop("session")
    )


def active_hours_local(feed: DataFrame, messages: DataFrame, profiles: DataFrame) -> DataFrame:
    """Users, feed rows and messages per weekday (1 is Monday) and hour on the users' own clocks.

    The clock shift is that of the user's profile on the day of the event; without one it is 0.
    """
    tasks = tasks_for(feed, messages)
    actions = _actions(feed, messages).select(
        "user_id", day_of("time").alias("event_date"), (F.hour("time") * 60 + F.minute("time")).alias("minute"),
        "feed_rows", "messages",
    )
    minutes = actions.repartition(tasks, "user_id", "event_date").groupBy("user_id", "event_date", "minute").agg(
        F.sum("feed_rows").alias("feed_rows"), F.sum("messages").alias("messages")
    ).repartition(tasks, "user_id")
    local = F.col("minute") + F.coalesce("clock_shift", F.lit(0))
    local_day = F.date_add("event_date", F.floor(local / 1440).cast("int"))
    per_user = with_profile(minutes, profiles, ["clock_shift"]).groupBy(
        (F.weekday(local_day) + 1).alias("weekday"), F.floor(F.pmod(local, F.lit(1440)) / 60).cast("int").alias("hour"), "user_id"
    ).agg(F.sum("feed_rows").alias("feed_rows"), F.sum("messages").alias("messages"))
    return per_user.groupBy("weekday", "hour").agg(
        F.count("user_id").alias("users"), F.sum("feed_rows").alias("feed_rows"), F.sum("messages").alias("messages")
    )


def kpi_hourly_alerts(feed: DataFrame, messages: DataFrame, day: DateLike, k: float = 3) -> DataFrame:
    """Each hour's figures on ``day`` beside the same hour of the seven days before, with an alert if far off.

    Far off means more than ``k`` sample standard deviations from the mean.
    That is decided on whole numbers, so a figure exactly on the limit gives no
    alert. With v the day's figure, s the sum and q the sum of squares of the
    seven, |v - s/7| > k * sqrt((q - s*s/7) / 6) is 6 (7v - s)^2 > 7 k^2 (7q - s^2).
    """
    day = to_date_value(day)
    first = day - dt.timedelta(days=7)
    recent = _actions(feed.where(time_in_days(feed, first, day)), messages.where(time_in_days(messages, first, day)))
    hour_keys = ("event_date", "hour")
    figures = (
        recent.groupBy(day_of("time").alias("event_date"), F.hour("time").alias("hour"), "user_id")
        .agg(*[F.sum(m).alias(m) for m in ("views", "likes", "feed_rows", "messages")])
        .groupBy(*hour_keys)
        .agg(F.count_if(F.col("feed_rows") > 0).alias("feed_users"), F.sum("views").alias("views"),
             F.sum("likes").alias("likes"), F.count_if(F.col("messages") > 0).alias("senders"),
             F.sum("messages").alias("messages"))
        .unpivot([*hour_keys], [*HOURLY_METRICS], "metric", "figure")
    )
    exact = F.when(F.col("event_date") < F.lit(day), F.col("figure").cast("decimal(18,0)"))
    levels = figures.groupBy("hour", "metric").agg(
        F.sum(F.when(F.col("event_date") == F.lit(day), F.col("figure"))).alias("value"),
        F.sum(exact).alias("s"), F.sum(exact * exact).alias("q"),
    )
    every_hour = feed.sparkSession.range(24).select(
        F.col("id").cast("int").alias("hour"), F.explode(F.array(*map(F.lit, HOURLY_METRICS))).alias("metric")
    )
    filled = every_hour.join(levels, ["hour", "metric"], "left").fillna(0, ["value", "s", "q"])
    off = 7 * F.col("value").cast("decimal(18,0)") - F.col("s")
    scatter = 7 * F.col("q") - F.col("s") * F.col("s")
    return filled.select(
        F.lit(day).alias("event_date"), "hour", "metric", "value",
        (F.col("s").cast("double") / 7).alias("expected"),
        F.sqrt(scatter.cast("double") / 42).alias("spread"),
        (6 * off * off > F.lit(7 * Decimal(str(k)) ** 2) * scatter).alias("alert"),
    )
