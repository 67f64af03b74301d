"""Week-over-week comparison of the app report figures.

This week runs from the Monday of the latest day L through L; the previous
week runs from the Monday of L - 7 through L - 7, so both cover the same
weekdays. Weeks are matched by dates, never by week numbers, so a comparison
across a year end works. Report rows are first reduced to additive totals per
day, the periods are summed from those, and the pivot to Previous_week /
This_week / Difference happens on the few resulting rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsecube.functions.dates import week_start_monday
from pulsecube.functions.numeric import round_half_even, safe_ratio
from pulsecube.operators.app_report import report_totals

PERIODS = ("Previous_week", "This_week", "Difference")
WOW_METRICS = ("user_rows", "views", "likes", "mean_ctr", "messages_per_user")


def tag_periods(rows: DataFrame) -> DataFrame:
    """Rows (report rows or per-day totals) of the two compared periods, with a ``period`` column."""
    latest = rows.select(F.max("day")).scalar()
    cut = F.date_sub(latest, 7)
    day = F.col("day")
    period = F.when(
        (day >= week_start_monday(latest)) & (day <= latest), F.lit("This_week")
    ).when((day >= week_start_monday(cut)) & (day <= cut), F.lit("Previous_week"))
    return rows.withColumn("period", period).where(F.col("period").isNotNull())


def _period_figures(tagged: DataFrame, keys: list[Column]) -> DataFrame:
    """Figures per period (and keys) from tagged per-day totals."""
    return tagged.groupBy(*keys, "period").agg(
        F.sum("user_rows").cast("double").alias("user_rows"),
        F.sum("views").cast("double").alias("views"),
        F.sum("likes").cast("double").alias("likes"),
        safe_ratio(F.sum("ctr_hundredths"), F.sum("ctr_rows") * F.lit(100)).alias("mean_ctr"),
        safe_ratio(F.sum("messages"), F.sum("user_rows")).alias("messages_per_user"),
    )


def _pivot_periods(per: DataFrame, key_names: list[str]) -> DataFrame:
    group_keys = [F.col(k) for k in key_names] or [F.lit(0).alias("_all")]
    wide = per.groupBy(*group_keys).agg(
        *[
            F.max(F.when(F.col("period") == p, F.col(m))).alias(f"{p}__{m}")
            for p in PERIODS[:2]
            for m in WOW_METRICS
        ]
    )

    def row(label: str) -> Column:
        if label == "Difference":
            values = [
                (F.col(f"This_week__{m}") - F.col(f"Previous_week__{m}")).alias(m)
                for m in WOW_METRICS
            ]
        else:
            values = [F.col(f"{label}__{m}").alias(m) for m in WOW_METRICS]
        return F.struct(F.lit(label).alias("period"), *values)

    return wide.select(*key_names, F.inline(F.array(*[row(p) for p in PERIODS])))


def week_over_week(rows: DataFrame) -> DataFrame:
    """Three rows (Previous_week, This_week, Difference) of five figures; none for empty input."""
    return week_over_week_from_totals(report_totals(rows))


def week_over_week_from_totals(totals: DataFrame) -> DataFrame:
    """The comparison from per-day ``report_totals`` of the report rows."""
    return _pivot_periods(_period_figures(tag_periods(totals), []), [])


def week_over_week_by_source(rows: DataFrame) -> DataFrame:
    """The week-over-week comparison per source value, null included."""
    per = _period_figures(tag_periods(report_totals(rows, ("source",))), [F.col("source")])
    return _pivot_periods(per, ["source"])


def week_over_week_pct(wow: DataFrame) -> DataFrame:
    """Percent change of each figure: r(Difference / Previous_week) * 100, r to 4 places."""
    wide = wow.groupBy(F.lit(0).alias("_all")).agg(
        *[
            F.max(F.when(F.col("period") == p, F.col(m))).alias(f"{p}__{m}")
            for p in ("Previous_week", "Difference")
            for m in WOW_METRICS
        ]
    )
    values = F.array(
        *[
            F.struct(
                F.lit(m).alias("variable"),
                (
                    round_half_even(safe_ratio(F.col(f"Difference__{m}"), F.col(f"Previous_week__{m}")), 4)
                    * F.lit(100.0)
                ).alias("value"),
            )
            for m in WOW_METRICS
        ]
    )
    return wide.select(F.inline(values))


def ordered_periods(wow: DataFrame) -> DataFrame:
    """Comparison rows in one partition in report order: Previous_week, This_week, Difference."""
    order = F.when(F.col("period") == "Previous_week", 0).when(F.col("period") == "This_week", 1).otherwise(2)
    return wow.repartition(1).sortWithinPartitions(order)
