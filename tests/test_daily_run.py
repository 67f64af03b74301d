"""Clean event tables and the whole daily run, on small tables made for the tests and on the sample tables."""

import datetime as dt

import pytest

from pulsecube import jobs
from pulsecube.plans import app_report
from pulsecube.plans.daily_run import deliveries
from pulsecube.plans.feed_report import FEED_REPORT_LABELS
from pulsecube.sources.summary_table import read_summary_table

from tests.helpers import feed_frame, message_frame, ts


def test_one_spelling_per_category_and_each_event_once(spark, scratch):
    noon, composed, decomposed = ts("2025-01-06 12:00:00"), "T\u00fcrkiye", "Tu\u0308rkiye"
    feed_frame(spark, [
        (1, 1, "view", noon, 1, 20, "iOS", decomposed, "ads"),
        (1, 1, " View\t", noon, 1, 20, "ios ", composed, "ads"),  # the same event once cleaned
        (2, None, "view", noon, None, None, "ios", f"{composed} ", " "),
        (3, 1, "fold", noon, 0, 30, None, "", "b"),
        (4, 1, "Fold", noon, 0, 30, None, None, "B"),
    ]).write.parquet(f"{scratch}/feed_actions.parquet")
    message_frame(spark, [(1, 2, noon, 1, 20, "iOS", composed.lower(), "ads ")] * 2).write.parquet(f"{scratch}/message_actions.parquet")
    rows = jobs.event_tables_clean(spark, scratch, f"{scratch}/clean").collect()
    assert sorted((r.table_name, r.user_id, r.action, r.os, r.country, r.source) for r in rows if r.user_id < 3) == [
        ("feed_actions", 1, "view", "iOS", composed, "ads"), ("feed_actions", 2, "view", "iOS", composed, None),
        ("message_actions", 1, None, "iOS", composed, "ads")]
    assert [(r.action, r.os, r.country, r.source) for r in rows if r.user_id >= 3] == [("Fold", None, None, "B")] * 2
    assert sorted(map(str, jobs.event_tables_clean(spark, f"{scratch}/clean").collect())) == sorted(map(str, rows))


def test_a_day_is_delivered_as_a_whole_and_replaced_by_the_next_run(spark, sf001, scratch, monkeypatch):
    as_of, table, output = dt.date(2025, 1, 7), "daily_run_case", f"{scratch}/out"
    run = lambda day, **labels: sorted(map(tuple, jobs.daily_run(spark, sf001, day, table, output, **labels).collect()))
    first = run(as_of)
    assert [name for name, *_ in first] == [
        "activity_cube", "app_report", "feed_report", "feed_trend_series", "week_over_week", "week_over_week_pct"]
    assert {day for _, day, _ in first} == {dt.date(2025, 1, 6)} and dict((n, c) for n, _, c in first)["feed_trend_series"] == 32
    stored = sorted(map(str, read_summary_table(spark, table).collect()))
    valid = sorted(map(str, deliveries(spark, output).collect()))

    with monkeypatch.context() as stopped:
        def stop(*_):
            raise RuntimeError("stopped between two outputs")
        stopped.setattr(app_report.AppReport, "write", stop)
        with pytest.raises(RuntimeError):
            run(as_of)
    assert sorted(map(str, deliveries(spark, output).collect())) == valid

    assert run(as_of, feed_labels={**FEED_REPORT_LABELS, "dau": "People"}) == first
    assert sorted(map(str, read_summary_table(spark, table).collect())) == stored
    folder = deliveries(spark, output).first()["folder"]
    assert any(line[0].startswith("People: ") for line in spark.read.text(f"{folder}/feed_report/text").collect())
    assert run(dt.date(2025, 1, 8)) and deliveries(spark, output).count() == 12


def test_report_figures_are_written_in_all_digits(spark):
    row = spark.createDataFrame([(12_345_678.0, 0.1, None)], "a double, b double, c double")
    assert tuple(row.select(*map(app_report.all_digits, "abc")).first()) == ("12345678.0", "0.1", None)
