"""Loads into the daily summary table: replace, append, empty days, re-runs."""

import datetime as dt

from pyspark.sql import functions as F

from pulsecube.operators.cube import activity_cube_range, daily_activity_cube
from pulsecube.plans import nightly_cube
from pulsecube.schemas import SUMMARY_COLUMNS, SUMMARY_TABLE_SCHEMA
from pulsecube.sources.summary_table import (
    append_days,
    create_summary_table,
    latest_loaded_day,
    read_summary_table,
    replace_days,
)
from pulsecube.sources.tables import read_cube_history, read_feed_actions, read_message_actions, table_path

from tests.helpers import assert_same_rows


def _inputs(spark, folder):
    return (
        read_feed_actions(spark, table_path(folder, "feed_actions")),
        read_message_actions(spark, table_path(folder, "message_actions")),
        read_cube_history(spark, table_path(folder, "activity_cube_history")),
    )


def _table(spark, scratch, name, history):
    create_summary_table(spark, name, f"{scratch}/{name}")
    append_days(history, name)
    return name


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_replace_is_idempotent_and_keeps_other_days(spark, sf001, scratch):
    feed, messages, history = _inputs(spark, sf001)
    table = _table(spark, scratch, "summary_replace", history)
    before_other = _rows(read_summary_table(spark, table).where("event_date <> DATE'2024-12-15'"))
    as_of = dt.date(2024, 12, 16)
    first = _rows(nightly_cube.load_report_day(spark, feed, messages, table, as_of, f"{scratch}/s1"))
    second = _rows(nightly_cube.load_report_day(spark, feed, messages, table, as_of, f"{scratch}/s2"))
    expected = _rows(daily_activity_cube(feed, messages, dt.date(2024, 12, 15)))
    assert_same_rows(first, expected)
    assert_same_rows(second, expected)
    after_other = _rows(read_summary_table(spark, table).where("event_date <> DATE'2024-12-15'"))
    assert_same_rows(after_other, before_other)
    assert read_summary_table(spark, table).columns == list(SUMMARY_COLUMNS)
    assert read_summary_table(spark, table).schema == SUMMARY_TABLE_SCHEMA


def test_append_twice_doubles_the_day(spark, sf001, scratch):
    feed, messages, history = _inputs(spark, sf001)
    table = _table(spark, scratch, "summary_append", history)
    as_of = dt.date(2025, 1, 1)
    once = _rows(nightly_cube.append_report_day(spark, feed, messages, table, as_of))
    twice = _rows(nightly_cube.append_report_day(spark, feed, messages, table, as_of))
    assert len(twice) == 2 * len(once)
    assert_same_rows(twice, once + once)


def test_replace_from_empty_input_empties_the_day(spark, sf001, scratch):
    feed, messages, history = _inputs(spark, sf001)
    table = _table(spark, scratch, "summary_empty", history)
    day = dt.date(2024, 12, 10)
    others = _rows(read_summary_table(spark, table).where(F.col("event_date") != F.lit(day)))
    empty = spark.createDataFrame([], SUMMARY_TABLE_SCHEMA)
    replace_days(spark, empty, table, day, day, f"{scratch}/stage")
    assert read_summary_table(spark, table).where(F.col("event_date") == F.lit(day)).count() == 0
    assert_same_rows(_rows(read_summary_table(spark, table).where(F.col("event_date") != F.lit(day))), others)


def test_backfill_repairs_range_and_repeats_change_nothing(spark, sf001, scratch):
    feed, messages, history = _inputs(spark, sf001)
    table = _table(spark, scratch, "summary_backfill", history)
    start, end = dt.date(2024, 12, 1), dt.date(2024, 12, 12)
    outside = _rows(read_summary_table(spark, table).where(~F.col("event_date").between(start, end)))
    got = _rows(nightly_cube.backfill(spark, feed, messages, table, start, end, f"{scratch}/b1"))
    assert_same_rows(got, _rows(activity_cube_range(feed, messages, start, end)))
    again = _rows(nightly_cube.backfill(spark, feed, messages, table, start, end, f"{scratch}/b2"))
    assert_same_rows(again, got)
    assert_same_rows(_rows(read_summary_table(spark, table).where(~F.col("event_date").between(start, end))), outside)


def test_catch_up_resumes_without_duplicates(spark, sf001, scratch):
    feed, messages, history = _inputs(spark, sf001)
    table = _table(spark, scratch, "summary_catch_up", history)
    # A first run stops after loading through 2024-12-20; the restart continues to the 24th.
    nightly_cube.catch_up(spark, feed, messages, table, dt.date(2024, 12, 21), f"{scratch}/c1")
    nightly_cube.catch_up(spark, feed, messages, table, dt.date(2024, 12, 25), f"{scratch}/c2")
    loaded = read_summary_table(spark, table).where(F.col("event_date") > F.lit(dt.date(2024, 12, 15)))
    expected = activity_cube_range(feed, messages, dt.date(2024, 12, 16), dt.date(2024, 12, 24))
    assert_same_rows(_rows(loaded), _rows(expected))
    rerun = nightly_cube.catch_up(spark, feed, messages, table, dt.date(2024, 12, 25), f"{scratch}/c3")
    assert rerun.count() == 0


def test_latest_loaded_day_passes_over_emptied_days(spark, sf001, scratch):
    _, _, history = _inputs(spark, sf001)
    table = _table(spark, scratch, "summary_latest", history)
    stored = read_summary_table(spark, table)
    days = sorted(r.event_date for r in stored.select("event_date").distinct().collect())
    assert latest_loaded_day(spark, table) == days[-1]
    empty = spark.createDataFrame([], SUMMARY_TABLE_SCHEMA)
    replace_days(spark, empty, table, days[-1], days[-1], f"{scratch}/stage")
    assert latest_loaded_day(spark, table) == days[-2]
    create_summary_table(spark, "summary_none", f"{scratch}/summary_none")
    assert latest_loaded_day(spark, "summary_none") is None
