"""Feed KPIs: daily active users, views, likes and click-through rate (CTR).

DAU is an exact distinct count of users with any feed row, whatever the
action; views and likes count rows whose action is exactly ``view`` or
``like``; CTR is likes / views and null when there are no views. Spark plans
a grouped exact distinct as two aggregations (per day and user, then per day),
each with map-side partial aggregation, so one very active account costs no
more than any other user after the first stage.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsecube.functions.dates import DateLike, day_of, time_in_days, to_date_value, week_end_sunday
from pulsecube.functions.labels import age_band, gender_label
from pulsecube.functions.numeric import round_half_even, safe_ratio
from pulsecube.operators.workload import tasks_for

KPI_METRICS = ("dau", "views", "likes", "ctr")


def _in_days(df: DataFrame, start: DateLike | None, end: DateLike | None) -> DataFrame:
    if start is None and end is None:
        return df
    return df.where(time_in_days(df, start, end))


def views_col() -> Column:
    return F.count_if(F.col("action") == "view")


def likes_col() -> Column:
    return F.count_if(F.col("action") == "like")


def _with_ctr(df: DataFrame) -> DataFrame:
    return df.withColumn("ctr", safe_ratio("likes", "views"))


def feed_kpi_daily(feed: DataFrame, start: DateLike | None = None, end: DateLike | None = None) -> DataFrame:
    """DAU, views, likes and CTR per day with feed rows in the range (None: open end)."""
    rows = _in_days(feed, start, end)
    daily = rows.groupBy(day_of("time").alias("event_date")).agg(
        F.count_distinct("user_id").alias("dau"),
        views_col().alias("views"),
        likes_col().alias("likes"),
    )
    return _with_ctr(daily)


def feed_kpi_trend(feed: DataFrame, as_of: DateLike, days: int = 8) -> DataFrame:
    """Feed KPIs per day from ``as_of - days`` through ``as_of - 1``; days without rows are absent."""
    as_of = to_date_value(as_of)
    return feed_kpi_daily(feed, as_of - dt.timedelta(days=days), as_of - dt.timedelta(days=1))


def feed_kpi_day(feed: DataFrame, day: DateLike) -> DataFrame:
    """Exactly one row of feed KPIs for one day, with zeros and a null CTR when it is empty."""
    day = to_date_value(day)
    rows = _in_days(feed, day, day)
    totals = rows.agg(
        F.count_distinct("user_id").alias("dau"),
        views_col().alias("views"),
        likes_col().alias("likes"),
    )
    return _with_ctr(totals).select(F.lit(day).alias("report_day"), "dau", "views", "likes", "ctr")


def feed_trend_series(trend: DataFrame) -> DataFrame:
    """Daily KPIs in long form (event_date, metric, value), one row per plotted series point.

    A null CTR keeps its row with a null value.
    """
    return trend.select(
        "event_date",
        *[F.col(m).cast("double").alias(m) for m in ("dau", "ctr", "views", "likes")],
    ).unpivot("event_date", ["dau", "ctr", "views", "likes"], "metric", "value")


def _segment_slices(rows: DataFrame, dims: dict[str, Column]) -> DataFrame:
    """Rows repeated once per dimension with (merged_by, merge_category) attached."""
    slices = F.array(
        *[F.struct(F.lit(name).alias("merged_by"), expr.cast("string").alias("merge_category"))
          for name, expr in dims.items()]
    )
    return rows.select("*", F.inline(slices))


def _labelled(feed: DataFrame, start: DateLike | None, end: DateLike | None) -> DataFrame:
    return _in_days(feed, start, end).select(
        day_of("time").alias("event_date"), "user_id", "action",
        gender_label("gender").alias("gender"), age_band("age").alias("age"), "os",
    )


def feed_kpi_by_segment_daily(
    feed: DataFrame, start: DateLike | None = None, end: DateLike | None = None
) -> DataFrame:
    """Feed KPIs per day and per gender label, age band and OS, with exact DAU per segment.

    Rows are summed per user and segment before they are repeated per dimension.
    A user's rows of a day stay in one task until they are counted.
    """
    rows = _labelled(feed, start, end)
    per_user = rows.repartition(tasks_for(rows), "event_date", "user_id").groupBy("event_date", "user_id", "gender", "age", "os").agg(
        views_col().alias("views"), likes_col().alias("likes")
    )
    sliced = _segment_slices(per_user, {name: F.col(name) for name in ("gender", "age", "os")})
    per_segment = sliced.groupBy("event_date", "merged_by", "merge_category", "user_id").agg(
        F.sum("views").alias("views"), F.sum("likes").alias("likes")
    ).groupBy("event_date", "merged_by", "merge_category").agg(
        F.count(F.lit(1)).alias("dau"),
        F.sum("views").alias("views"),
        F.sum("likes").alias("likes"),
    )
    return _with_ctr(per_segment)


def approx_dau_by_segment_daily(
    feed: DataFrame,
    start: DateLike | None = None,
    end: DateLike | None = None,
    rsd: float = 0.01,
) -> DataFrame:
    """Approximate distinct users per day and segment from HyperLogLog sketches.

    Every row enters one sketch, of its day and combination of segments; the
    sketches merge per dimension. ``rsd`` is the target relative standard
    deviation.
    """
    size = min(21, max(4, math.ceil(2 * math.log2(1.04 / rsd))))
    sketches = _labelled(feed, start, end).groupBy("event_date", "gender", "age", "os").agg(
        F.hll_sketch_agg("user_id", size).alias("sketch")
    )
    sliced = _segment_slices(sketches, {name: F.col(name) for name in ("gender", "age", "os")})
    return sliced.groupBy("event_date", "merged_by", "merge_category").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("dau_estimate")
    )


def feed_kpi_by_country_source_daily(
    feed: DataFrame, start: DateLike | None = None, end: DateLike | None = None
) -> DataFrame:
    """Feed KPIs per day, country and source, both exactly as stored."""
    rows = _in_days(feed, start, end)
    grouped = rows.groupBy(day_of("time").alias("event_date"), "country", "source").agg(
        F.count_distinct("user_id").alias("dau"),
        views_col().alias("views"),
        likes_col().alias("likes"),
    )
    return _with_ctr(grouped)


def viral_post_share_daily(feed: DataFrame, min_reach_percent: int = 1) -> DataFrame:
    """Per day: viewers, views, and the posts seen by more than ``min_reach_percent`` of the viewers.

    Views without a post count for the day only. The day's viewers are counted
    from its (user, post) rows, which also give every post's reach.
    """
    shown = feed.where(F.col("action") == "view").select(day_of("time").alias("event_date"), "user_id", "post_id")
    seen = shown.repartition(tasks_for(shown), "event_date", "user_id").groupBy(
        "event_date", "user_id", "post_id").agg(F.count(F.lit(1)).alias("views"))
    days = seen.groupBy("event_date", "user_id").agg(F.sum("views").alias("views")).groupBy("event_date").agg(
        F.count("user_id").alias("viewers"), F.sum("views").alias("views"))
    posts = seen.where(F.col("post_id").isNotNull()).groupBy("event_date", "post_id").agg(
        F.count("user_id").alias("reach"), F.sum("views").alias("post_views"))
    viral = F.col("reach") * 100 > F.lit(min_reach_percent) * F.col("viewers")
    return days.join(posts, "event_date", "left").groupBy("event_date", "viewers", "views").agg(
        F.count_if(viral).alias("viral_posts"),
        F.coalesce(F.sum(F.when(viral, F.col("post_views"))), F.lit(0)).alias("viral_views"),
    ).withColumn("viral_share", F.col("viral_views") / F.col("views"))


def feed_kpi_weekly(feed: DataFrame) -> DataFrame:
    """Weekly users, active days, views, likes and CTR per Monday-to-Sunday week.

    Weeks are labelled by their Sunday and computed from dates, so a week
    across a year end stays one week.
    """
    rows = feed.select(day_of("time").alias("day"), "user_id", "action")
    # Per week and user: the measures and one bit for each weekday with a row.
    per_user = rows.groupBy(week_end_sunday("day").alias("week_end"), "user_id").agg(
        F.bit_or(F.expr("shiftleft(1, weekday(day))")).alias("weekdays"),
        views_col().alias("views"),
        likes_col().alias("likes"),
    )
    weekly = per_user.groupBy("week_end").agg(
        F.bit_count(F.bit_or("weekdays")).cast("long").alias("active_days"),
        F.count("user_id").alias("wau"),
        F.sum("views").alias("views"),
        F.sum("likes").alias("likes"),
    )
    return _with_ctr(weekly)


def pct_change(value: Column, base: Column) -> Column:
    """Percent change r((value - base) / base) * 100 with r rounding to 4 places, ties to even."""
    return round_half_even(safe_ratio(value - base, base), 4) * F.lit(100.0)


def feed_kpi_week_ago_change(
    feed: DataFrame, start: DateLike | None = None, end: DateLike | None = None
) -> DataFrame:
    """Each day's KPIs beside the same weekday a week earlier, with the percent change.

    The daily KPIs are one row per day, so the window that finds the row of
    seven days earlier stays small however large the feed table is.
    """
    lo = None if start is None else to_date_value(start) - dt.timedelta(days=7)
    week_ago = Window.orderBy(F.unix_date("event_date")).rangeBetween(-7, -7)
    daily = feed_kpi_daily(feed, lo, end).select(
        "event_date", *[F.col(m).cast("double").alias(m) for m in KPI_METRICS]
    )
    joined = daily.select("*", *[F.first(m).over(week_ago).alias(f"prev_{m}") for m in KPI_METRICS])
    if start is not None:
        joined = joined.where(F.col("event_date") >= F.lit(to_date_value(start)))
    per_metric = F.array(
        *[
            F.struct(
                F.lit(m).alias("metric"),
                F.col(m).alias("value"),
                F.col(f"prev_{m}").alias("week_ago"),
            )
            for m in KPI_METRICS
        ]
    )
    long = joined.select("event_date", F.inline(per_metric))
    return long.withColumn("pct_change", pct_change(F.col("value"), F.col("week_ago")))


def approx_dau_daily(feed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate DAU per day with exact views and likes, in one aggregation."""
    return feed.groupBy(day_of("time").alias("event_date")).agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("dau_estimate"),
        views_col().alias("views"),
        likes_col().alias("likes"),
    )


def ctr_by_post_daily(feed: DataFrame, start: DateLike | None = None, end: DateLike | None = None) -> DataFrame:
    """Distinct users, views, likes and CTR per day and post (null post kept as its own group).

    Separates content effects from user effects in the CTR. A post's users are
    split into parts that are counted in different tasks, so a post that draws a
    large share of all rows is spread over many of them: several parts per task,
    which evens out their sizes. The counts of the parts then meet in as many
    tasks as the rows were dealt to.
    """
    rows = _in_days(feed, start, end).select(day_of("time").alias("event_date"), "post_id", "user_id", "action")
    tasks = tasks_for(rows)
    part = F.pmod(F.hash("user_id"), F.lit(16 * tasks)).alias("part")
    per_part = rows.select("*", part).repartition(tasks, "event_date", "post_id", "part").groupBy(
        "event_date", "post_id", "part"
    ).agg(
        F.count_distinct("user_id").alias("users"),
        views_col().alias("views"),
        likes_col().alias("likes"),
    )
    per_post = per_part.repartition(tasks, "event_date", "post_id").groupBy("event_date", "post_id").agg(
        F.sum("users").alias("users"),
        F.sum("views").alias("views"),
        F.sum("likes").alias("likes"),
    )
    return _with_ctr(per_post)


def top_posts_daily(
    feed: DataFrame, k: int = 10, start: DateLike | None = None, end: DateLike | None = None
) -> DataFrame:
    """The ``k`` most viewed posts of each day, ranked 1..k (ties: more likes, then lower post id).

    Rows without a post are left out. The rank filter lets Spark keep only
    the top ``k`` rows per day in every task before the rows of a day meet,
    so a day with many posts never moves more than ``k`` rows per task.
    """
    per_post = ctr_by_post_daily(feed, start, end).where(F.col("post_id").isNotNull())
    order = Window.partitionBy("event_date").orderBy(
        F.col("views").desc(), F.col("likes").desc(), F.col("post_id").asc()
    )
    ranked = per_post.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= F.lit(k)).select(
        "event_date", "rank", "post_id", "views", "likes", "ctr", "users"
    )
