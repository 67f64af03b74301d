"""Runnable jobs: one function per report, table or check, taking (spark, folder).

``folder`` holds the input tables as Parquet (``feed_actions.parquet``,
``message_actions.parquet``, ``activity_cube_history.parquet``). Every other
parameter is optional:

* ``as_of`` (the run date) defaults to the day after the latest event day in
  either event table, so a run reports on the latest day with data;
* ``day`` (for single-day tables) defaults to the report day ``as_of - 1``;
* ``start`` / ``end`` default to open ends, i.e. the whole tables.

Jobs that write (summary-table loads, exports, streams) work below the
shared folder named by ``spark.checkpoint.dir``, in a fresh folder per run.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsecube.functions.dates import DateLike, day_of, to_date_value
from pulsecube.operators import (
    activity,
    app_report,
    audience,
    communities,
    comparison,
    cube,
    feed_kpis,
    history,
    messenger,
    quality,
    rhythm,
    spelling,
)
from pulsecube.plans import daily_run as daily_run_plan
from pulsecube.plans import nightly_cube
from pulsecube.plans import app_report as app_report_plan
from pulsecube.plans.feed_report import FEED_REPORT_LABELS
from pulsecube.plans.feed_report import feed_daily_report as build_feed_report
from pulsecube.schemas import FEED_ACTIONS_SCHEMA, MESSAGE_ANSWERS_SCHEMA
from pulsecube.sources import summary_table, tables, tsv
from pulsecube.sources.workspace import run_folder
from pulsecube.streaming import incremental

FEED = "feed_actions"
MESSAGES = "message_actions"
HISTORY = "activity_cube_history"
PROFILES = "user_profiles"
ANSWERS = "message_answers"


def _feed(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_feed_actions(spark, tables.table_path(folder, FEED))


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_message_actions(spark, tables.table_path(folder, MESSAGES))


def _history(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_cube_history(spark, tables.table_path(folder, HISTORY))


def _profiles(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(tables.table_path(folder, PROFILES))


def _answers(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(MESSAGE_ANSWERS_SCHEMA).parquet(tables.table_path(folder, ANSWERS))


def _event_day_span(
    spark: SparkSession, folder: str, readers: tuple[Callable, ...] = (_feed, _messages)
) -> tuple[dt.date | None, dt.date | None]:
    # The day of the earliest (latest) time is the earliest (latest) day, so
    # the times are aggregated as stored and only the two results converted.
    times = reduce(DataFrame.unionByName, (read(spark, folder).select("time") for read in readers))
    row = times.agg(day_of(F.min("time")), day_of(F.max("time"))).first()
    return row[0], row[1]


def resolve_as_of(
    spark: SparkSession, folder: str, as_of: DateLike | None, *readers: Callable
) -> dt.date:
    """``as_of`` as a date; by default the day after the latest event day.

    ``readers`` are the tables whose events count, by default both.
    """
    if as_of is not None:
        return to_date_value(as_of)
    latest = _event_day_span(spark, folder, readers or (_feed, _messages))[1]
    if latest is None:
        return dt.date.today()
    return latest + dt.timedelta(days=1)


def _day(spark: SparkSession, folder: str, day: DateLike | None, *readers: Callable) -> dt.date:
    if day is not None:
        return to_date_value(day)
    return resolve_as_of(spark, folder, None, *readers) - dt.timedelta(days=1)


# Activity cube and its inputs ---------------------------------------------

def daily_activity_cube(spark: SparkSession, folder: str, day: DateLike | None = None) -> DataFrame:
    """One day's activity cube by gender label, age band and OS."""
    return cube.daily_activity_cube(_feed(spark, folder), _messages(spark, folder), _day(spark, folder, day))


def activity_cube_range(
    spark: SparkSession, folder: str, start: DateLike | None = None, end: DateLike | None = None
) -> DataFrame:
    """The activity cube of every day of a range (default: every event day)."""
    return cube.activity_cube_range(_feed(spark, folder), _messages(spark, folder), start, end)


def activity_cube_country_source(spark: SparkSession, folder: str, day: DateLike | None = None) -> DataFrame:
    """One day's activity cube by country and acquisition source."""
    return cube.activity_cube_country_source(
        _feed(spark, folder), _messages(spark, folder), _day(spark, folder, day)
    )


def activity_cube_by_receiver(spark: SparkSession, folder: str) -> DataFrame:
    """The activity cube of every event day with received messages under the receiver's own profile."""
    return cube.activity_cube_by_receiver(_feed(spark, folder), _messages(spark, folder), _profiles(spark, folder))


def feed_user_daily(spark: SparkSession, folder: str, day: DateLike | None = None) -> DataFrame:
    """Likes and views per user segment on one day."""
    return activity.feed_user_daily(_feed(spark, folder), _day(spark, folder, day, _feed))


def message_user_daily(spark: SparkSession, folder: str, day: DateLike | None = None) -> DataFrame:
    """Messages sent and received per user segment on one day."""
    return activity.message_user_daily(_messages(spark, folder), _day(spark, folder, day, _messages))


def message_contacts_daily(spark: SparkSession, folder: str, day: DateLike | None = None) -> DataFrame:
    """Per user: messages and distinct contacts in both directions on one day."""
    return activity.message_contacts_daily(_messages(spark, folder), _day(spark, folder, day, _messages))


def user_activity_daily(spark: SparkSession, folder: str, day: DateLike | None = None) -> DataFrame:
    """Feed and message measures per user segment on one day, zero-filled."""
    return activity.user_activity_daily(_feed(spark, folder), _messages(spark, folder), _day(spark, folder, day))


# Summary table loads ------------------------------------------------------
#
# ``table`` names the lasting summary table that a load writes to; it is made
# from the stored history on first use. Without it each run makes its own.

def _seeded_summary_table(spark: SparkSession, folder: str, work: str, name: str | None = None) -> str:
    """The summary table ``name``; if there is none yet, a new one in ``work`` with a copy of the stored history."""
    if name and spark.catalog.tableExists(name):
        return name
    name = name or "summary_" + work.rsplit("-", 1)[-1][:16]
    summary_table.create_summary_table(spark, name, f"{work}/summary")
    summary_table.append_days(_history(spark, folder), name)
    return name


def activity_cube_daily_load(
    spark: SparkSession, folder: str, as_of: DateLike | None = None, table: str | None = None
) -> DataFrame:
    """Nightly load: replace the report day in a summary table seeded from the history."""
    as_of = resolve_as_of(spark, folder, as_of)
    work = run_folder(spark, "activity_cube_daily_load")
    table = _seeded_summary_table(spark, folder, work, table)
    return nightly_cube.load_report_day(
        spark, _feed(spark, folder), _messages(spark, folder), table, as_of, f"{work}/staging"
    )


def activity_cube_append_load(
    spark: SparkSession, folder: str, as_of: DateLike | None = None, table: str | None = None
) -> DataFrame:
    """The original append-only nightly load, on a summary table seeded from the history."""
    as_of = resolve_as_of(spark, folder, as_of)
    work = run_folder(spark, "activity_cube_append_load")
    table = _seeded_summary_table(spark, folder, work, table)
    return nightly_cube.append_report_day(spark, _feed(spark, folder), _messages(spark, folder), table, as_of)


def activity_cube_catch_up(
    spark: SparkSession, folder: str, as_of: DateLike | None = None, table: str | None = None
) -> DataFrame:
    """Load every day after the latest loaded day through the report day."""
    as_of = resolve_as_of(spark, folder, as_of)
    work = run_folder(spark, "activity_cube_catch_up")
    table = _seeded_summary_table(spark, folder, work, table)
    return nightly_cube.catch_up(
        spark, _feed(spark, folder), _messages(spark, folder), table, as_of, f"{work}/staging"
    )


def activity_cube_backfill(
    spark: SparkSession,
    folder: str,
    start: DateLike | None = None,
    end: DateLike | None = None,
    table: str | None = None,
) -> DataFrame:
    """Recompute and replace a range of days (default: every event day) in the summary table."""
    if start is None or end is None:
        first, last = _event_day_span(spark, folder)
        if first is None:
            first = last = dt.date.today()
        start = first if start is None else start
        end = last if end is None else end
    work = run_folder(spark, "activity_cube_backfill")
    table = _seeded_summary_table(spark, folder, work, table)
    return nightly_cube.backfill(
        spark, _feed(spark, folder), _messages(spark, folder), table, start, end, f"{work}/staging"
    )


def daily_run(
    spark: SparkSession,
    folder: str,
    as_of: DateLike | None = None,
    table: str | None = None,
    output: str | None = None,
    feed_labels: Mapping[str, str] = FEED_REPORT_LABELS,
    app_labels: Mapping[str, str] = app_report_plan.APP_REPORT_LABELS,
) -> DataFrame:
    """The whole day: load the cube into ``table`` and deliver both morning reports below ``output``.

    One row per deliverable with its number of rows. The run may be repeated
    at any time: the day is replaced in the table, and the new reports take
    the place of the earlier ones once all are written (see
    ``plans.daily_run.deliveries``).
    """
    as_of = resolve_as_of(spark, folder, as_of)
    day = nightly_cube.report_day(as_of)
    output = output or run_folder(spark, "daily_run")
    work = f"{output}/{day.isoformat()}/{run_folder(spark, 'run').rsplit('/', 1)[-1]}"
    rows = {"activity_cube": activity_cube_daily_load(spark, folder, as_of, table).count()}

    rows["feed_report"] = len(feed_daily_report(spark, folder, as_of, f"{work}/feed_report", feed_labels).take(2))
    series = spark.read.option("header", True).csv(f"{work}/feed_report/trend_series")
    rows["feed_trend_series"] = series.count()

    rows["app_report"] = len(app_daily_report(spark, folder, as_of, f"{work}/app_report", app_labels).take(2))
    for name in ("week_over_week", "week_over_week_pct"):
        rows[name] = spark.read.option("header", True).csv(f"{work}/app_report/{name}").count()

    daily_run_plan.commit(spark, output, day, rows, work)
    delivered = daily_run_plan.deliveries(spark, output).where(F.col("report_day") == F.lit(day))
    return delivered.select("deliverable", "report_day", "rows")


# Summary history maintenance ----------------------------------------------

def cube_history_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite a copy of the summary history without its exact repeated rows."""
    work = run_folder(spark, "cube_history_dedupe")
    table = _seeded_summary_table(spark, folder, work)
    stored = summary_table.read_summary_table(spark, table)
    span = stored.agg(F.min("event_date"), F.max("event_date")).first()
    if span[0] is None:
        return stored
    summary_table.replace_days(
        spark, history.dedupe_history(stored), table, span[0], span[1], f"{work}/staging"
    )
    return summary_table.read_summary_table(spark, table)


def cube_history_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the summary history with the latest loaded version of each slice."""
    path = run_folder(spark, "cube_history_compaction")
    loads = spark.read.parquet(tables.table_path(folder, "activity_cube_loads"))
    latest = history.latest_versions(loads)
    latest.repartition("event_date").write.partitionBy("event_date").parquet(path)
    return spark.read.schema(latest.schema).parquet(path).select(*latest.columns)


def cube_history_load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored day: rows, distinct rows, slices, repeated and conflicting slices."""
    return history.history_load_audit(_history(spark, folder))


def cube_history_missing_days(spark: SparkSession, folder: str) -> DataFrame:
    """Days between the first and last stored day without any row."""
    return history.history_missing_days(_history(spark, folder))


def cube_history_reconcile(
    spark: SparkSession, folder: str, start: DateLike | None = None, end: DateLike | None = None
) -> DataFrame:
    """Slices and measures where stored figures differ from figures recomputed from events."""
    computed = cube.activity_cube_range(_feed(spark, folder), _messages(spark, folder), start, end)
    return history.reconcile_history(_history(spark, folder), computed, start, end)


# Clean event tables ---------------------------------------------------------

def event_tables_clean(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Both event tables with one spelling per category and no repeated rows, written below ``output``.

    The result holds the rows of both, told apart by ``table_name``.
    """
    output = output or run_folder(spark, "event_tables_clean")
    events = {
        FEED: tables.read_feed_actions(spark, tables.table_path(folder, FEED), raw=True),
        MESSAGES: tables.read_message_actions(spark, tables.table_path(folder, MESSAGES), raw=True),
    }
    # Read back from files, the dictionary has a known size, by which Spark
    # decides whether to broadcast it.
    spelling.spelling_dictionary(*events.values()).write.parquet(f"{output}/spellings")
    dictionary = spark.read.parquet(f"{output}/spellings")
    found = []
    for name, rows in events.items():
        path = tables.table_path(output, name)
        spelling.cleaned(rows, dictionary).write.parquet(path)
        found.append(spark.read.schema(rows.schema).parquet(path).withColumn("table_name", F.lit(name)))
    columns = ("table_name", "user_id", "post_id", "reciever_id", "action", "time", "gender", "age", "os", "country", "source")
    return found[0].unionByName(found[1], allowMissingColumns=True).select(*columns)


# Feed reports ---------------------------------------------------------------

def feed_daily_report(
    spark: SparkSession,
    folder: str,
    as_of: DateLike | None = None,
    output: str | None = None,
    labels: Mapping[str, str] = FEED_REPORT_LABELS,
) -> DataFrame:
    """The morning feed report row (figures and text in the words of ``labels``).

    The text and the trend chart data are written below ``output``.
    """
    as_of = resolve_as_of(spark, folder, as_of, _feed)
    report = build_feed_report(_feed(spark, folder), as_of, labels=labels)
    report.write(output or run_folder(spark, "feed_daily_report"))
    return report.summary


def feed_kpi_trend(
    spark: SparkSession, folder: str, as_of: DateLike | None = None, days: int = 8
) -> DataFrame:
    """Feed KPIs per day over the ``days`` days before ``as_of``."""
    return feed_kpis.feed_kpi_trend(_feed(spark, folder), resolve_as_of(spark, folder, as_of, _feed), days)


def feed_trend_series(
    spark: SparkSession, folder: str, as_of: DateLike | None = None, days: int = 8
) -> DataFrame:
    """The trend chart's four series in long form."""
    return feed_kpis.feed_trend_series(feed_kpi_trend(spark, folder, as_of, days))


def feed_kpi_by_segment_daily(
    spark: SparkSession, folder: str, start: DateLike | None = None, end: DateLike | None = None
) -> DataFrame:
    """Feed KPIs per day and demographic segment."""
    return feed_kpis.feed_kpi_by_segment_daily(_feed(spark, folder), start, end)


def approx_dau_by_segment_daily(
    spark: SparkSession, folder: str, start: DateLike | None = None, end: DateLike | None = None
) -> DataFrame:
    """Approximate DAU per day and demographic segment."""
    return feed_kpis.approx_dau_by_segment_daily(_feed(spark, folder), start, end)


def feed_kpi_by_country_source_daily(
    spark: SparkSession, folder: str, start: DateLike | None = None, end: DateLike | None = None
) -> DataFrame:
    """Feed KPIs per day, country and source."""
    return feed_kpis.feed_kpi_by_country_source_daily(_feed(spark, folder), start, end)


def ctr_by_post_daily(
    spark: SparkSession, folder: str, start: DateLike | None = None, end: DateLike | None = None
) -> DataFrame:
    """Distinct users, views, likes and CTR per day and post."""
    return feed_kpis.ctr_by_post_daily(_feed(spark, folder), start, end)


def top_posts_daily(
    spark: SparkSession, folder: str, start: DateLike | None = None, end: DateLike | None = None
) -> DataFrame:
    """The ten most viewed posts of each day with their likes, CTR and distinct users."""
    return feed_kpis.top_posts_daily(_feed(spark, folder), 10, start, end)


def viral_post_share_daily(spark: SparkSession, folder: str, min_reach_percent: int = 1) -> DataFrame:
    """Share of each day's views that go to posts reaching more than ``min_reach_percent`` of its viewers."""
    return feed_kpis.viral_post_share_daily(_feed(spark, folder), min_reach_percent)


def feed_kpi_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly feed KPIs per Monday-to-Sunday week."""
    return feed_kpis.feed_kpi_weekly(_feed(spark, folder))


def feed_kpi_week_ago_change(
    spark: SparkSession, folder: str, start: DateLike | None = None, end: DateLike | None = None
) -> DataFrame:
    """Daily feed KPIs beside the same weekday a week earlier."""
    return feed_kpis.feed_kpi_week_ago_change(_feed(spark, folder), start, end)


def approx_dau_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate DAU with exact views and likes per day."""
    return feed_kpis.approx_dau_daily(_feed(spark, folder))


# App report -----------------------------------------------------------------

def app_user_daily(spark: SparkSession, folder: str, as_of: DateLike | None = None) -> DataFrame:
    """The fifteen days of per-user report rows before ``as_of``."""
    return app_report.app_user_daily(
        _feed(spark, folder), _messages(spark, folder), resolve_as_of(spark, folder, as_of)
    )


def app_daily_report(
    spark: SparkSession,
    folder: str,
    as_of: DateLike | None = None,
    output: str | None = None,
    labels: Mapping[str, str] = app_report_plan.APP_REPORT_LABELS,
) -> DataFrame:
    """The morning app report row; its text, comparison CSV and chart data are written below ``output``."""
    as_of = resolve_as_of(spark, folder, as_of)
    work = output or run_folder(spark, "app_daily_report")
    # The report rows are computed once: their per-day totals (one row per
    # day) are stored and every output of the report is derived from them.
    totals = app_report_plan.daily_totals(_feed(spark, folder), _messages(spark, folder), as_of)
    totals.coalesce(1).write.mode("errorifexists").parquet(f"{work}/daily_totals")
    report = app_report_plan.app_report_from_totals(spark.read.parquet(f"{work}/daily_totals"), labels)
    report.write(work)
    return report.headline


def week_over_week(spark: SparkSession, folder: str, as_of: DateLike | None = None) -> DataFrame:
    """This ISO week to date against the same weekdays of the week before."""
    return comparison.week_over_week(app_user_daily(spark, folder, as_of))


def week_over_week_pct(spark: SparkSession, folder: str, as_of: DateLike | None = None) -> DataFrame:
    """Percent change of each week-over-week figure."""
    return comparison.week_over_week_pct(week_over_week(spark, folder, as_of))


def week_over_week_by_source(spark: SparkSession, folder: str, as_of: DateLike | None = None) -> DataFrame:
    """The week-over-week comparison per acquisition source."""
    return comparison.week_over_week_by_source(app_user_daily(spark, folder, as_of))


def _report_rows(spark: SparkSession, folder: str, start: DateLike | None, end: DateLike | None) -> DataFrame:
    return app_report.app_user_rows(_feed(spark, folder), _messages(spark, folder), start, end)


def app_kpi_daily(
    spark: SparkSession, folder: str, start: DateLike | None = None, end: DateLike | None = None
) -> DataFrame:
    """The app report's headline figures for every day of a range."""
    return app_report.app_kpi_daily(_report_rows(spark, folder, start, end))


def source_share_daily(
    spark: SparkSession, folder: str, start: DateLike | None = None, end: DateLike | None = None
) -> DataFrame:
    """Ads and organic shares of each day's report rows."""
    return app_report.source_share_daily(_report_rows(spark, folder, start, end))


def app_kpi_monthly(
    spark: SparkSession, folder: str, start: DateLike | None = None, end: DateLike | None = None
) -> DataFrame:
    """Monthly roll-up of the report rows."""
    return app_report.app_kpi_monthly(_report_rows(spark, folder, start, end))


# Messenger and audience ---------------------------------------------------

def message_kpi_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily messages, senders, receivers, pairs and messages per sender."""
    return messenger.message_kpi_daily(_messages(spark, folder))


def approx_message_reach_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Exact messages with approximate senders and receivers per day."""
    return messenger.approx_message_reach_daily(_messages(spark, folder))


def message_replies_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of users who wrote to each other per day, and how many wrote both ways."""
    return messenger.message_replies_daily(_messages(spark, folder), _answers(spark, folder))


def message_communities(spark: SparkSession, folder: str) -> DataFrame:
    """The group of users each user mostly exchanges messages with."""
    return communities.message_communities(_messages(spark, folder), _answers(spark, folder))


def user_survival_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """The share of users who still use the app after a number of weeks."""
    return audience.user_survival_weekly(_feed(spark, folder), _messages(spark, folder))


def app_dau_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily feed users, senders and users active in either."""
    return audience.app_dau_daily(_feed(spark, folder), _messages(spark, folder))


def user_retention_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, feed users and their returns to the feed 1, 7 and 30 days later."""
    return audience.user_retention_daily(_feed(spark, folder))


def active_users_rolling_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, users active that day, in the last 7 and in the last 30 days, and stickiness."""
    return audience.active_users_rolling_daily(_feed(spark, folder), _messages(spark, folder))


def new_users_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, active users, first-time users and returning users."""
    return audience.new_users_daily(_feed(spark, folder), _messages(spark, folder))


def user_lifecycle_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """New, retained, returned and lost users per week."""
    return audience.user_lifecycle_weekly(_feed(spark, folder), _messages(spark, folder))


def user_sessions(spark: SparkSession, folder: str, gap_minutes: int = 30) -> DataFrame:
    """Each user's visits with their start, end and actions."""
    return rhythm.user_sessions(_feed(spark, folder), _messages(spark, folder), gap_minutes)


def active_hours_local(spark: SparkSession, folder: str) -> DataFrame:
    """Users and actions per weekday and hour on the users' own clocks."""
    return rhythm.active_hours_local(_feed(spark, folder), _messages(spark, folder), _profiles(spark, folder))


def kpi_hourly_alerts(
    spark: SparkSession, folder: str, as_of: DateLike | None = None, k: float = 3
) -> DataFrame:
    """The report day's figures per hour, flagged where they are far from the week before."""
    day = resolve_as_of(spark, folder, as_of) - dt.timedelta(days=1)
    return rhythm.kpi_hourly_alerts(_feed(spark, folder), _messages(spark, folder), day, k)


def feed_messenger_overlap_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily users of only the feed, only the messenger, or both."""
    return audience.feed_messenger_overlap_daily(_feed(spark, folder), _messages(spark, folder))


def senders_without_feed_daily(
    spark: SparkSession, folder: str, start: DateLike | None = None, end: DateLike | None = None
) -> DataFrame:
    """Users who sent messages on a day without feed activity that day."""
    return audience.senders_without_feed_daily(_feed(spark, folder), _messages(spark, folder), start, end)


# Data quality ---------------------------------------------------------------

def _validated(spark: SparkSession, checked: quality.Validation, folder: str) -> DataFrame:
    checked.accepted.write.mode("errorifexists").parquet(f"{folder}/accepted")
    checked.quarantined.write.mode("errorifexists").parquet(f"{folder}/quarantined")
    return checked.counts


def feed_actions_validation(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Rule breaches of the raw feed rows.

    The usable rows go to ``accepted`` below ``output`` (default: a fresh work
    folder), the others with the rules they break to ``quarantined``.
    """
    raw = tables.read_feed_actions(spark, tables.table_path(folder, FEED), raw=True)
    return _validated(
        spark, quality.validate_feed_actions(raw), output or run_folder(spark, "feed_actions_validation"))


def message_actions_validation(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Rule breaches of the raw message rows; writes them as ``feed_actions_validation`` does."""
    raw = tables.read_message_actions(spark, tables.table_path(folder, MESSAGES), raw=True)
    return _validated(
        spark, quality.validate_message_actions(raw), output or run_folder(spark, "message_actions_validation"))


def event_repeats_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Exact repeated rows per event table and day."""
    feed = tables.read_feed_actions(spark, tables.table_path(folder, FEED), raw=True)
    messages = tables.read_message_actions(spark, tables.table_path(folder, MESSAGES), raw=True)
    return quality.event_repeats_daily(feed, messages)


def feed_actions_tsv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Export the feed table as tab-separated text and read it back with the declared schema."""
    path = f"{run_folder(spark, 'feed_actions_tsv_roundtrip')}/feed_actions.tsv"
    raw = tables.read_feed_actions(spark, tables.table_path(folder, FEED), raw=True)
    tsv.write_tsv_with_names(raw, path)
    return tsv.read_tsv_with_names(spark, path, FEED_ACTIONS_SCHEMA)


# Streaming --------------------------------------------------------------------
#
# A stream goes on from what ``progress`` holds: pass the same folder on every
# run. Without it a run starts from the beginning in a fresh folder.

def feed_kpi_streaming(spark: SparkSession, folder: str, progress: str | None = None) -> DataFrame:
    """Per-day feed KPIs maintained from the feed table read as a stream."""
    stream = incremental.feed_kpi_stream(tables.table_path(folder, FEED), progress or run_folder(spark, "feed_kpi_streaming"))
    incremental.run_until_caught_up(spark, stream)
    return incremental.feed_kpi_current(spark, stream)


def message_kpi_streaming(spark: SparkSession, folder: str, progress: str | None = None) -> DataFrame:
    """Daily messenger KPIs maintained from the message table read as a stream."""
    stream = incremental.message_kpi_stream(
        tables.table_path(folder, MESSAGES), progress or run_folder(spark, "message_kpi_streaming")
    )
    incremental.run_until_caught_up(spark, stream)
    return incremental.message_kpi_current(spark, stream)


def reply_times_streaming(spark: SparkSession, folder: str, progress: str | None = None) -> DataFrame:
    """How long each answered message waited, maintained from messages and answers read as streams."""
    streams = incremental.reply_times_stream(
        tables.table_path(folder, MESSAGES),
        tables.table_path(folder, ANSWERS),
        progress or run_folder(spark, "reply_times_streaming"),
    )
    incremental.run_until_caught_up(spark, *streams)
    return incremental.reply_times_current(spark, streams)


def activity_cube_streaming(spark: SparkSession, folder: str, progress: str | None = None) -> DataFrame:
    """The activity cube of every event day maintained from both tables read as streams."""
    streams = incremental.activity_cube_stream(
        tables.table_path(folder, FEED),
        tables.table_path(folder, MESSAGES),
        progress or run_folder(spark, "activity_cube_streaming"),
    )
    incremental.run_until_caught_up(spark, *streams)
    return incremental.activity_cube_current(spark, streams)


def app_user_daily_streaming(spark: SparkSession, folder: str, progress: str | None = None) -> DataFrame:
    """Per-user report rows of every event day maintained from both tables read as streams."""
    streams = incremental.app_user_daily_stream(
        tables.table_path(folder, FEED),
        tables.table_path(folder, MESSAGES),
        progress or run_folder(spark, "app_user_daily_streaming"),
    )
    incremental.run_until_caught_up(spark, *streams)
    return incremental.app_user_daily_current(spark, streams)
