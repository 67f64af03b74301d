"""Small hand-worked tables for viral posts, replies, history compaction and validation output."""

import datetime as dt

from pyspark.sql import functions as F

from pulsecube import jobs
from pulsecube.operators import feed_kpis, history, messenger
from pulsecube.schemas import FEED_ACTIONS_SCHEMA

NOON = dt.datetime(2025, 1, 6, 12)


def feed_rows(spark, rows):
    full = [(user, post, action, time, 1, 30, "iOS", "Russia", "ads") for user, post, action, time in rows]
    return spark.createDataFrame(full, FEED_ACTIONS_SCHEMA)


def test_viral_posts_need_more_than_the_stated_reach(spark):
    feed = feed_rows(spark, [
        (1, 10, "view", NOON), (1, 10, "view", NOON), (2, 10, "view", NOON), (3, 11, "view", NOON),
        (4, None, "view", NOON), (5, 10, "like", NOON),
    ])
    def row(percent):
        return tuple(feed_kpis.viral_post_share_daily(feed, percent).first())[1:]
    assert row(25) == (4, 5, 1, 3, 0.6)
    assert row(24) == (4, 5, 2, 4, 0.8)
    assert row(50) == (4, 5, 0, 0, 0.0)


def test_replies_count_each_pair_once(spark):
    schema = "user_id long, reciever_id long, time timestamp_ntz"
    messages = spark.createDataFrame(
        [(1, 2, NOON), (1, 2, NOON), (3, 1, NOON), (4, 4, NOON), (5, None, NOON)], schema)
    answers = spark.createDataFrame([(2, 1, NOON), (1, 3, NOON + dt.timedelta(days=1))], schema)
    found = {r[0].day: tuple(r)[1:] for r in messenger.message_replies_daily(messages, answers).collect()}
    assert found == {6: (2, 1, 0.5), 7: (1, 0, 0.0)}


def test_latest_version_of_each_slice_wins(spark):
    day, late = dt.date(2025, 1, 6), NOON + dt.timedelta(hours=1)
    schema = ("event_date date, merged_by string, merge_category string, views long, likes long, messages_recieved long, "
              "messages_sent long, users_recieved long, users_sent long, loaded_at timestamp_ntz")
    rows = [
        (day, "os", "iOS", 9, 0, 0, 0, 0, 0, NOON), (day, "os", "iOS", 5, 1, 0, 0, 0, 0, late),
        (day, "os", "iOS", 5, 2, 0, 0, 0, 0, late), (day, "os", "iOS", 5, 2, 0, 0, 0, 0, late),
        (day, "os", "", 1, 1, 1, 1, 1, 1, NOON),
    ]
    latest = history.latest_versions(spark.createDataFrame(rows, schema))
    assert sorted(map(tuple, latest.collect())) == sorted([rows[4], rows[2]])
    assert sorted(map(tuple, history.latest_versions(latest).collect())) == sorted(map(tuple, latest.collect()))


def test_validation_writes_accepted_and_quarantined_rows(spark, scratch):
    folder, output = f"{scratch}/tables", f"{scratch}/checked"
    rows = [(1, 10, "view", NOON), (None, 10, "View", NOON), (None, 10, "View", NOON), (2, None, "like", None)]
    feed_rows(spark, rows).write.parquet(f"{folder}/feed_actions.parquet")
    counts = {r["rule"]: r["rows"] for r in jobs.feed_actions_validation(spark, folder, output).collect()}
    assert counts["null_user_id"] == 2 and counts["repeated_row"] == 1
    assert spark.read.parquet(f"{output}/accepted").select("user_id").collect() == [(1,)]
    broken = spark.read.parquet(f"{output}/quarantined").select(F.array_sort("broken_rules")).collect()
    assert sorted(r[0] for r in broken) == [
        ["null_post_id", "null_time"], ["null_user_id", "repeated_row", "unknown_action"], ["null_user_id", "unknown_action"]]


def test_feed_jobs_read_only_the_feed(spark, scratch):
    feed_rows(spark, [(1, 10, "view", NOON)]).write.parquet(f"{scratch}/feed_actions.parquet")
    assert jobs.feed_user_daily(spark, scratch).count() == 1
    assert jobs.feed_kpi_trend(spark, scratch).count() == 1
    assert jobs.feed_daily_report(spark, scratch).count() == 1


def test_stream_job_goes_on_from_its_progress(spark, scratch):
    tables, progress = f"{scratch}/tables", f"{scratch}/progress"
    path = f"{tables}/feed_actions.parquet"
    feed_rows(spark, [(1, 10, "view", NOON)]).write.parquet(path)
    assert jobs.feed_kpi_streaming(spark, tables, progress).first()["views"] == 1
    feed_rows(spark, [(2, 10, "view", NOON), (2, 10, "like", NOON)]).write.mode("append").parquet(path)
    row = jobs.feed_kpi_streaming(spark, tables, progress).first()
    assert (row["dau"], row["views"], row["likes"]) == (2, 2, 1)


def test_report_files_hold_the_text_and_full_figures(spark, sf001, scratch):
    headline = jobs.app_daily_report(spark, sf001, output=f"{scratch}/app").first()
    text = "\n".join(r[0] for r in spark.read.text(f"{scratch}/app/text").collect())
    assert text == headline["text"]
    written = spark.read.option("header", True).csv(f"{scratch}/app/week_over_week").collect()
    figures = {r["period"]: r for r in jobs.week_over_week(spark, sf001).collect()}
    assert [r["period"] for r in written] == ["Previous_week", "This_week", "Difference"]
    assert len(figures) == 3
    for row in written:
        assert all(float(row[c]) == figures[row["period"]][c] for c in row.asDict() if c != "period")
    report = jobs.feed_daily_report(spark, sf001, output=f"{scratch}/feed").first()
    assert "\n".join(r[0] for r in spark.read.text(f"{scratch}/feed/text").collect()) == report["text"]
    series = spark.read.option("header", True).csv(f"{scratch}/feed/trend_series").select("metric", "event_date").collect()
    assert series == sorted(series) and len(series) == 32


def test_load_into_a_lasting_table_replaces_its_day(spark, sf001):
    name = "lasting_summary_for_test"
    first = jobs.activity_cube_daily_load(spark, sf001, table=name).count()
    assert jobs.activity_cube_daily_load(spark, sf001, table=name).count() == first > 0
    spark.sql(f"DROP TABLE {name}")
