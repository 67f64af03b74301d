"""Streaming jobs: late rows, a stop and restart, and a replayed micro-batch."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from pulsecube.operators.cube import activity_cube_range
from pulsecube.operators.feed_kpis import feed_kpi_daily
from pulsecube.operators.messenger import message_kpi_daily
from pulsecube.schemas import MESSAGE_ANSWERS_SCHEMA
from pulsecube.sources.tables import read_feed_actions, read_message_actions, table_path
from pulsecube.streaming import incremental

from tests.helpers import assert_same_rows, message_frame


def _rows(df):
    return [tuple(r) for r in df.collect()]


def _write_parts(df, folder, parts, seed):
    # Random spread over files: every file holds rows of many days, so later
    # files carry late rows for days already seen.
    df.withColumn("_r", F.rand(seed)).repartition(parts, "_r").drop("_r").write.mode("append").parquet(folder)


@pytest.fixture()
def arriving(spark, sf001, scratch):
    feed = read_feed_actions(spark, table_path(sf001, "feed_actions"), raw=True)
    messages = read_message_actions(spark, table_path(sf001, "message_actions"), raw=True)
    first_feed, later_feed = feed.randomSplit([0.5, 0.5], seed=7)
    first_msg, later_msg = messages.randomSplit([0.5, 0.5], seed=7)
    src = {"feed": f"{scratch}/src_feed", "messages": f"{scratch}/src_messages"}
    _write_parts(first_feed, src["feed"], 2, 1)
    _write_parts(first_msg, src["messages"], 2, 1)
    later = {"feed": later_feed, "messages": later_msg}
    return src, later, scratch


def _drop_last_commit(checkpoint):
    commits = f"{checkpoint}/commits"
    last = max((n for n in os.listdir(commits) if n.isdigit()), key=int)
    os.remove(f"{commits}/{last}")
    crc = f"{commits}/.{last}.crc"
    if os.path.exists(crc):
        os.remove(crc)


def test_feed_and_message_kpis_survive_restart_and_replay(spark, arriving):
    src, later, scratch = arriving
    feed_stream = incremental.feed_kpi_stream(src["feed"], f"{scratch}/feed_kpi", max_files_per_trigger=1)
    msg_stream = incremental.message_kpi_stream(src["messages"], f"{scratch}/msg_kpi", max_files_per_trigger=1)
    incremental.run_until_caught_up(spark, feed_stream, msg_stream)
    _write_parts(later["feed"], src["feed"], 2, 2)
    _write_parts(later["messages"], src["messages"], 2, 2)
    incremental.run_until_caught_up(spark, feed_stream, msg_stream)
    # Pretend the last batch crashed after writing its output but before its commit.
    _drop_last_commit(feed_stream.checkpoint)
    _drop_last_commit(msg_stream.checkpoint)
    incremental.run_until_caught_up(spark, feed_stream, msg_stream)

    feed = read_feed_actions(spark, src["feed"])
    messages = read_message_actions(spark, src["messages"])
    assert_same_rows(_rows(incremental.feed_kpi_current(spark, feed_stream)), _rows(feed_kpi_daily(feed)))
    assert_same_rows(_rows(incremental.message_kpi_current(spark, msg_stream)), _rows(message_kpi_daily(messages)))


def test_activity_cube_and_report_rows_streams(spark, arriving):
    from pulsecube.operators.app_report import app_user_rows

    src, later, scratch = arriving
    cube_streams = incremental.activity_cube_stream(src["feed"], src["messages"], f"{scratch}/cube", 1)
    rows_streams = incremental.app_user_daily_stream(src["feed"], src["messages"], f"{scratch}/rows", 1)
    incremental.run_until_caught_up(spark, *cube_streams, *rows_streams)
    _write_parts(later["feed"], src["feed"], 2, 3)
    _write_parts(later["messages"], src["messages"], 2, 3)
    incremental.run_until_caught_up(spark, *cube_streams, *rows_streams)

    feed = read_feed_actions(spark, src["feed"])
    messages = read_message_actions(spark, src["messages"])
    assert_same_rows(
        _rows(incremental.activity_cube_current(spark, cube_streams)),
        _rows(activity_cube_range(feed, messages, None, None)),
    )
    assert_same_rows(
        _rows(incremental.app_user_daily_current(spark, rows_streams)),
        _rows(app_user_rows(feed, messages, None, None)),
    )


def test_compaction_keeps_totals_through_new_batches_and_replay(spark, arriving):
    src, later, scratch = arriving
    stream = incremental.feed_kpi_stream(src["feed"], f"{scratch}/feed_compact", max_files_per_trigger=1)
    incremental.run_until_caught_up(spark, stream)
    assert stream.pending_batches(spark) >= 2
    through = stream.compact(spark)
    assert stream.pending_batches(spark) == 0
    assert stream.compact(spark) == through
    # A compaction that stopped before its commit leaves a folder without a
    # success marker; reads and later compactions must not use it.
    unfinished = f"{stream.snapshots}/through=999999"
    os.makedirs(unfinished)
    with open(f"{unfinished}/part-00000.parquet", "wb") as out:
        out.write(b"not parquet")
    assert stream._latest_snapshot(spark) == through

    _write_parts(later["feed"], src["feed"], 2, 4)
    incremental.run_until_caught_up(spark, stream)
    stream.compact(spark)
    assert stream.pending_batches(spark) == 0
    second = stream._latest_snapshot(spark)
    assert second > through
    # Pretend the last batch crashed after its output was written and merged
    # but before its commit: the replay rewrites a batch the snapshot holds.
    _drop_last_commit(stream.checkpoint)
    incremental.run_until_caught_up(spark, stream)
    assert stream.pending_batches(spark) == 0

    feed = read_feed_actions(spark, src["feed"])
    assert_same_rows(_rows(incremental.feed_kpi_current(spark, stream)), _rows(feed_kpi_daily(feed)))


def test_compaction_of_cube_partials(spark, arriving):
    src, later, scratch = arriving
    streams = incremental.activity_cube_stream(src["feed"], src["messages"], f"{scratch}/cube_compact", 1)
    incremental.run_until_caught_up(spark, *streams)
    for stream in streams:
        stream.compact(spark)
    _write_parts(later["feed"], src["feed"], 2, 5)
    incremental.run_until_caught_up(spark, *streams)
    assert streams[0].pending_batches(spark) >= 1

    feed = read_feed_actions(spark, src["feed"])
    messages = read_message_actions(spark, src["messages"])
    assert_same_rows(
        _rows(incremental.activity_cube_current(spark, streams)),
        _rows(activity_cube_range(feed, messages, None, None)),
    )


def test_reply_times_count_late_messages_across_a_restart(spark, scratch):
    rng = random.Random(4)
    start = dt.datetime(2024, 10, 26, 22)  # the night clocks change in many time zones

    def at(minutes):
        return start + dt.timedelta(minutes=minutes, microseconds=minutes)

    messages = [(rng.randrange(4), rng.choice([0, 1, 2, 3, None]), at(rng.randrange(600))) for _ in range(120)]
    answers = [(rng.randrange(4), rng.choice([0, 1, 2, 3, None]), at(rng.randrange(600))) for _ in range(80)]
    messages += messages[:5] + [(8, 9, at(7))]
    answers += answers[:5] + [(9, 8, at(7)), (9, 8, at(6))]  # at the same time, and before any message
    expected = []
    for user, other, time in set(answers):
        asked = max((t for a, b, t in messages if (a, b) == (other, user) and other is not None and t <= time), default=None)
        expected.append((user, other, time, asked, (time - asked).total_seconds() if asked else None))

    streams = incremental.reply_times_stream(f"{scratch}/messages", f"{scratch}/answers", f"{scratch}/progress", 1)
    for part in (1, 0):  # answers whose messages come only after the restart
        sent = [(*row, 1, 30, "iOS", "Russia", "ads") for row in messages[part::2]]
        message_frame(spark, sent).coalesce(2).write.mode("append").parquet(f"{scratch}/messages")
        answered = spark.createDataFrame(answers[part::2], MESSAGE_ANSWERS_SCHEMA)
        answered.coalesce(2).write.mode("append").parquet(f"{scratch}/answers")
        incremental.run_until_caught_up(spark, *streams)
    _drop_last_commit(streams[0].checkpoint)
    incremental.run_until_caught_up(spark, *streams)
    assert_same_rows(_rows(incremental.reply_times_current(spark, streams)), expected)
    for stream in streams:
        stream.compact(spark)
    assert_same_rows(_rows(incremental.reply_times_current(spark, streams)), expected)
