"""The morning app report: headline figures, source shares, text and weekly change."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsecube.functions.dates import DateLike
from pulsecube.functions.text import rounded_text, with_thousands
from pulsecube.operators.app_report import app_user_daily, kpi_latest_from_totals, report_totals
from pulsecube.operators.comparison import (
    WOW_METRICS,
    ordered_periods,
    week_over_week_from_totals,
    week_over_week_pct,
)

APP_REPORT_LABELS: Mapping[str, str] = {
    "title": "App key figures for yesterday:",
    "user_rows": "DAU",
    "views": "Views",
    "likes": "Likes",
    "mean_ctr": "CTR",
    "messages": "Messages (total)",
    "messages_per_user": "Messages per user",
    "users_organic": "Organic users",
    "users_ads": "Ads users",
    "missing": "n/a",
}


def app_report_text(labels: Mapping[str, str] = APP_REPORT_LABELS) -> Column:
    """Report text of a headline row, line by line as the morning message shows it."""

    def line(key: str, value: Column, suffix: str = "") -> Column:
        shown = F.coalesce(value, F.lit(labels["missing"]))
        return F.concat(F.lit(f"{labels[key]}: "), shown, F.lit(suffix))

    def percent(c: str) -> Column:
        return rounded_text(F.col(c) * F.lit(100.0), 2)

    return F.concat_ws(
        "\n",
        F.lit("_" * 15),
        F.lit(labels["title"]),
        F.lit(""),
        line("user_rows", with_thousands("user_rows")),
        line("views", with_thousands("views")),
        line("likes", with_thousands("likes")),
        line("mean_ctr", percent("mean_ctr"), "%"),
        line("messages", F.col("messages").cast("string")),
        line("messages_per_user", rounded_text("messages_per_user", 2)),
        F.lit("-" * 15),
        line("users_organic", percent("users_organic"), "%"),
        line("users_ads", percent("users_ads"), "%"),
    )


def all_digits(column: str) -> Column:
    """A number as text without an exponent, as spreadsheets read it, with every digit however small it is."""
    return F.call_function("format_number", F.col(column), F.lit("0.0" + "#" * 339)).alias(column)


@dataclass(frozen=True)
class AppReport:
    """Headline row with text, the week-over-week table and its percent changes."""

    headline: DataFrame
    week_over_week: DataFrame
    week_over_week_pct: DataFrame

    def write(self, folder: str) -> None:
        """Write the text, the comparison CSV (period first, report order) and the chart data."""
        self.headline.select("text").coalesce(1).write.mode("errorifexists").text(f"{folder}/text")
        ordered_periods(self.week_over_week).select("period", *map(all_digits, WOW_METRICS)).write.mode("errorifexists").option("header", True).csv(
            f"{folder}/week_over_week"
        )
        self.week_over_week_pct.coalesce(1).write.mode("errorifexists").option("header", True).csv(
            f"{folder}/week_over_week_pct"
        )


def app_report_from_totals(
    totals: DataFrame, labels: Mapping[str, str] = APP_REPORT_LABELS
) -> AppReport:
    """The app report from per-day ``report_totals`` of its report rows."""
    headline = kpi_latest_from_totals(totals).withColumn("text", app_report_text(labels))
    wow = week_over_week_from_totals(totals)
    return AppReport(headline=headline, week_over_week=wow, week_over_week_pct=week_over_week_pct(wow))


def app_daily_report(
    feed: DataFrame,
    messages: DataFrame,
    as_of: DateLike,
    labels: Mapping[str, str] = APP_REPORT_LABELS,
) -> AppReport:
    """Build the app report for a run on ``as_of`` from the fifteen preceding days.

    The frames are lazy and share the per-day totals; callers producing all
    three outputs should store ``daily_totals`` once and use
    ``app_report_from_totals`` on the stored copy, as the app report job does.
    """
    return app_report_from_totals(daily_totals(feed, messages, as_of), labels)


def daily_totals(feed: DataFrame, messages: DataFrame, as_of: DateLike) -> DataFrame:
    """Per-day totals of the report rows of a run on ``as_of`` (at most fifteen rows)."""
    return report_totals(app_user_daily(feed, messages, as_of))
