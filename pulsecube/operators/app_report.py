"""Per-user report rows of the app report and the figures built on them.

``app_user_daily`` gives, per day, one row per feed group (user, OS, gender,
country, source, raw values) carrying the message count of every message group
(user, country, source) of the same user and day. Both sides are aggregated
before the join, so the join sees a handful of rows per user and day even for
the busiest account. A user with several devices or countries therefore has
several rows and repeated message counts; users who only sent messages are
absent. The report figures are then simple aggregates of these rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsecube.functions.dates import DateLike, day_of, month_start, time_in_days, to_date_value
from pulsecube.functions.numeric import round_half_even, safe_ratio

REPORT_WINDOW_DAYS = 15


def _in_days(df: DataFrame, start: DateLike | None, end: DateLike | None) -> DataFrame:
    if start is None and end is None:
        return df
    return df.where(time_in_days(df, start, end))


def report_window(as_of: DateLike, days: int = REPORT_WINDOW_DAYS) -> tuple[dt.date, dt.date]:
    """First and last day of the report rows for a run on ``as_of``."""
    as_of = to_date_value(as_of)
    return as_of - dt.timedelta(days=days), as_of - dt.timedelta(days=1)


def feed_groups(feed: DataFrame) -> DataFrame:
    """Views, likes and rounded CTR per (day, user, os, gender, country, source).

    Only rows with a post count as views or likes; CTR is rounded to two
    places with ties to even and is null without views.
    """
    with_post = F.col("post_id").isNotNull()
    groups = feed.groupBy(
        day_of("time").alias("day"), "user_id", "os", "gender", "country", "source"
    ).agg(
        F.count_if(with_post & (F.col("action") == "view")).alias("views"),
        F.count_if(with_post & (F.col("action") == "like")).alias("likes"),
    )
    return groups.withColumn("ctr", round_half_even(safe_ratio("likes", "views"), 2))


def message_groups(messages: DataFrame) -> DataFrame:
    """Messages sent per (day, sender, country, source)."""
    return messages.groupBy(day_of("time").alias("day"), "user_id", "country", "source").agg(
        F.count(F.lit(1)).alias("messages")
    )


def pair_feed_with_messages(feeds: DataFrame, messages: DataFrame) -> DataFrame:
    """Report rows from feed groups and message groups (see module docstring)."""
    sent = messages.select("day", "user_id", "messages")
    joined = feeds.join(sent, ["day", "user_id"], "left")
    messages_col = F.coalesce(F.col("messages"), F.lit(0)).cast("long")
    return joined.select(
        "day",
        month_start("day").alias("month"),
        "user_id",
        "country",
        "source",
        "views",
        "likes",
        "ctr",
        messages_col.alias("messages"),
        messages_col.cast("double").alias("messages_per_user"),
    )


def app_user_rows(
    feed: DataFrame, messages: DataFrame, start: DateLike | None, end: DateLike | None
) -> DataFrame:
    """Report rows for every day from ``start`` through ``end`` (None: open end)."""
    return pair_feed_with_messages(
        feed_groups(_in_days(feed, start, end)),
        message_groups(_in_days(messages, start, end)),
    )


def app_user_daily(
    feed: DataFrame, messages: DataFrame, as_of: DateLike, days: int = REPORT_WINDOW_DAYS
) -> DataFrame:
    """Report rows of the ``days`` days before ``as_of``."""
    start, end = report_window(as_of, days)
    return app_user_rows(feed, messages, start, end)


def mean_of_hundredths(value: Column | str) -> Column:
    """Mean of non-null values that are whole hundredths, summed exactly as integers."""
    col = F.col(value) if isinstance(value, str) else value
    hundredths = F.sum(F.rint(col * F.lit(100.0)).cast("long"))
    return safe_ratio(hundredths, F.count(col) * F.lit(100))


def report_figures() -> list[Column]:
    """Aggregates of the app report over a set of report rows."""
    return [
        F.count(F.lit(1)).alias("user_rows"),
        F.sum("views").alias("views"),
        F.sum("likes").alias("likes"),
        mean_of_hundredths("ctr").alias("mean_ctr"),
        F.sum("messages").alias("messages"),
        safe_ratio(F.sum("messages"), F.count(F.lit(1))).alias("messages_per_user"),
    ]


def source_shares(sources: tuple[str, ...] = ("ads", "organic")) -> list[Column]:
    """Fraction of rows per exact source value, rounded to four places with ties to even."""
    total = F.count(F.lit(1))
    return [
        round_half_even(safe_ratio(F.count_if(F.col("source") == s), total), 4).alias(f"users_{s}")
        for s in sources
    ]


def report_totals(rows: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Additive totals of report rows per day (and ``keys``).

    Every report figure is a ratio of these sums, so the headline, the daily
    figures and the week-over-week comparison can all be derived from this
    small table (one row per day and key) instead of from the report rows.
    ``ctr_hundredths`` is the sum of rounded CTRs as whole hundredths and
    ``ctr_rows`` the number of rows with a CTR.
    """
    return rows.groupBy("day", *keys).agg(
        F.count(F.lit(1)).alias("user_rows"),
        F.sum("views").alias("views"),
        F.sum("likes").alias("likes"),
        F.sum(F.rint(F.col("ctr") * F.lit(100.0)).cast("long")).alias("ctr_hundredths"),
        F.count("ctr").alias("ctr_rows"),
        F.sum("messages").alias("messages"),
        F.count_if(F.col("source") == "ads").alias("ads_rows"),
        F.count_if(F.col("source") == "organic").alias("organic_rows"),
    )


def kpi_latest_from_totals(totals: DataFrame) -> DataFrame:
    """Headline figures and source shares of the latest day of ``report_totals``."""
    latest = totals.select(F.max("day")).scalar()
    return totals.where(F.col("day") == latest).select(
        "day",
        "user_rows",
        "views",
        "likes",
        safe_ratio("ctr_hundredths", F.col("ctr_rows") * F.lit(100)).alias("mean_ctr"),
        "messages",
        safe_ratio("messages", "user_rows").alias("messages_per_user"),
        round_half_even(safe_ratio("ads_rows", "user_rows"), 4).alias("users_ads"),
        round_half_even(safe_ratio("organic_rows", "user_rows"), 4).alias("users_organic"),
    )


def latest_day_rows(rows: DataFrame) -> DataFrame:
    """Rows of the greatest ``day``, found by an uncorrelated scalar subquery."""
    latest = rows.select(F.max("day")).scalar()
    return rows.where(F.col("day") == latest)


def app_kpi_latest(rows: DataFrame) -> DataFrame:
    """Headline figures and source shares of the latest day; no row for empty input."""
    return latest_day_rows(rows).groupBy("day").agg(*report_figures(), *source_shares())


def app_kpi_daily(rows: DataFrame) -> DataFrame:
    """Headline figures of every day of the report rows."""
    return rows.groupBy("day").agg(*report_figures())


def source_share_daily(rows: DataFrame) -> DataFrame:
    """Row count and ads/organic shares of every day of the report rows."""
    return rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("user_rows"), *source_shares()
    )


def app_kpi_monthly(rows: DataFrame) -> DataFrame:
    """Monthly roll-up of report rows, with distinct users per month."""
    return rows.groupBy("month").agg(
        F.count(F.lit(1)).alias("user_rows"),
        F.count_distinct("user_id").alias("users"),
        F.sum("views").alias("views"),
        F.sum("likes").alias("likes"),
        F.sum("messages").alias("messages"),
        mean_of_hundredths("ctr").alias("mean_ctr"),
        safe_ratio(F.sum("messages"), F.count(F.lit(1))).alias("messages_per_user"),
    )
