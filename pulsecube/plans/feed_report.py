"""The morning feed report: yesterday's feed KPIs as text, plus the trend chart data."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsecube.functions.dates import DateLike
from pulsecube.functions.text import fixed_decimals
from pulsecube.operators.feed_kpis import feed_kpi_day, feed_kpi_trend, feed_trend_series
from pulsecube.plans.nightly_cube import report_day

FEED_REPORT_LABELS: Mapping[str, str] = {
    "title": "News feed figures for yesterday:",
    "dau": "DAU",
    "views": "Views",
    "likes": "Likes",
    "ctr": "CTR",
}


def feed_report_text(labels: Mapping[str, str] = FEED_REPORT_LABELS) -> F.Column:
    """Report text of a feed KPI row: title, blank line, then one ``label: value`` line each."""
    return F.concat_ws(
        "\n",
        F.lit(labels["title"]),
        F.lit(""),
        F.concat(F.lit(f"{labels['dau']}: "), F.col("dau").cast("string")),
        F.concat(F.lit(f"{labels['views']}: "), F.col("views").cast("string")),
        F.concat(F.lit(f"{labels['likes']}: "), F.col("likes").cast("string")),
        F.concat(F.lit(f"{labels['ctr']}: "), fixed_decimals("ctr", 2)),
    )


@dataclass(frozen=True)
class FeedReport:
    """The report day's figures with their text, the daily trend and its chart series."""

    summary: DataFrame
    trend: DataFrame
    series: DataFrame

    def write(self, folder: str) -> None:
        """Write the text and the chart series below ``folder`` for delivery."""
        self.summary.select("text").coalesce(1).write.mode("errorifexists").text(f"{folder}/text")
        self.series.repartition(1).sortWithinPartitions("metric", "event_date").write.mode("errorifexists").option(
            "header", True
        ).csv(f"{folder}/trend_series")


def feed_daily_report(
    feed: DataFrame,
    as_of: DateLike,
    days: int = 8,
    labels: Mapping[str, str] = FEED_REPORT_LABELS,
) -> FeedReport:
    """Build the feed report for a run on ``as_of`` (report day as_of - 1)."""
    day = report_day(as_of)
    summary = feed_kpi_day(feed, day).withColumn("text", feed_report_text(labels))
    trend = feed_kpi_trend(feed, as_of, days)
    return FeedReport(summary=summary, trend=trend, series=feed_trend_series(trend))
