"""Nightly loads of the activity cube into the daily summary table.

* ``load_report_day`` replaces the report day (as_of - 1) in the table, so a
  re-run leaves the table as it was and a run after late events repairs it.
* ``append_report_day`` keeps the original append-only behaviour.
* ``catch_up`` loads every day after the latest loaded day through the report
  day, one day at a time in date order, so a stopped run restarts where it
  stopped.
* ``backfill`` recomputes a range of days and replaces them.

The cube for all days of a run is computed in one Spark job and staged in
the run's own folder before any day of the table changes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsecube.functions.dates import DateLike, day_of, to_date_value
from pulsecube.operators.cube import activity_cube, daily_activity_cube
from pulsecube.schemas import SUMMARY_COLUMNS, SUMMARY_TABLE_SCHEMA
from pulsecube.sources.summary_table import (
    append_days,
    latest_loaded_day,
    overwrite_days,
    read_summary_table,
    replace_days,
)


def report_day(as_of: DateLike) -> dt.date:
    return to_date_value(as_of) - dt.timedelta(days=1)


def _day_rows(spark: SparkSession, table: str, day: dt.date) -> DataFrame:
    return read_summary_table(spark, table).where(F.col("event_date") == F.lit(day))


def load_report_day(
    spark: SparkSession,
    feed: DataFrame,
    messages: DataFrame,
    table: str,
    as_of: DateLike,
    staging: str,
) -> DataFrame:
    """Replace the report day in the summary table; return that day's rows after the run."""
    day = report_day(as_of)
    replace_days(spark, daily_activity_cube(feed, messages, day), table, day, day, staging)
    return _day_rows(spark, table, day)


def append_report_day(
    spark: SparkSession, feed: DataFrame, messages: DataFrame, table: str, as_of: DateLike
) -> DataFrame:
    """Append the report day's cube; return every row of that day after the run."""
    day = report_day(as_of)
    append_days(daily_activity_cube(feed, messages, day), table)
    return _day_rows(spark, table, day)


def backfill(
    spark: SparkSession,
    feed: DataFrame,
    messages: DataFrame,
    table: str,
    start: DateLike,
    end: DateLike,
    staging: str,
) -> DataFrame:
    """Replace every day from ``start`` through ``end``; return the table's rows in the range."""
    lo, hi = to_date_value(start), to_date_value(end)
    replace_days(spark, activity_cube(feed, messages, lo, hi), table, lo, hi, staging)
    stored = read_summary_table(spark, table)
    return stored.where(F.col("event_date").between(F.lit(lo), F.lit(hi)))


def _latest_loaded_day(spark: SparkSession, table: str) -> dt.date | None:
    return latest_loaded_day(spark, table)


def _earliest_event_day(feed: DataFrame, messages: DataFrame) -> dt.date | None:
    firsts = feed.select(day_of("time").alias("d")).unionByName(messages.select(day_of("time").alias("d")))
    return firsts.agg(F.min("d")).first()[0]


def catch_up(
    spark: SparkSession,
    feed: DataFrame,
    messages: DataFrame,
    table: str,
    as_of: DateLike,
    staging: str,
) -> DataFrame:
    """Load each day after the latest loaded day through the report day; return the rows written.

    If the table is empty, loading starts at the earliest event day. Days are
    written in date order, each by its own replace, so after an interruption
    the latest loaded day is complete and every earlier day of the run is too;
    a restart continues from there without writing any day twice.
    """
    last = report_day(as_of)
    latest = _latest_loaded_day(spark, table)
    if latest is None:
        earliest = _earliest_event_day(feed, messages)
        latest = None if earliest is None else earliest - dt.timedelta(days=1)
    if latest is None or latest >= last:
        return spark.createDataFrame([], SUMMARY_TABLE_SCHEMA)
    first = latest + dt.timedelta(days=1)
    # All days are computed in one job and staged partitioned by day, so
    # each day's insert below reads only its own staged folder. The cube has
    # a few dozen rows per day, so gathering each day into one task before
    # the write is cheap and leaves one file per day. No day after the
    # latest loaded day holds rows, so nothing has to be emptied.
    all_days = f"{staging}/all_days"
    cube = activity_cube(feed, messages, first, last).select(*SUMMARY_COLUMNS)
    cube.repartition("event_date").write.mode("errorifexists").partitionBy("event_date").parquet(
        all_days
    )
    computed = spark.read.schema(SUMMARY_TABLE_SCHEMA).parquet(all_days).select(*SUMMARY_COLUMNS)
    days_with_rows = sorted(r.event_date for r in computed.select("event_date").distinct().collect())
    for day in days_with_rows:
        overwrite_days(spark, computed.where(F.col("event_date") == F.lit(day)), table)
    return computed
