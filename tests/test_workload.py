"""Groupings of many small groups get more tasks as their tables grow, so that no task's memory does."""

import re

import pytest

from pulsecube.operators import audience, feed_kpis, quality, rhythm, spelling, workload
from tests.helpers import feed_frame, message_frame, ts


def _deals(frame, capsys) -> list[int]:
    frame.explain()
    found = re.findall(r"hashpartitioning\(.*?, (\d+)\), REPARTITION_BY_NUM", capsys.readouterr().out)
    return [int(tasks) for tasks in found]


def _largest_deal(frame, capsys) -> int:
    return max(_deals(frame, capsys), default=0)


@pytest.fixture()
def feed(spark, monkeypatch):
    monkeypatch.setattr(workload, "ROWS_PER_TASK", 10)
    return feed_frame(spark, [
        (user, 7, "view", ts("2024-01-05 10:00"), 1, 20, "iOS", "Chile", "ads") for user in range(300)])


@pytest.fixture()
def messages(spark):
    return message_frame(spark, [(1, 2, ts("2024-01-05 10:00"), 1, 20, "iOS", "Chile", "ads")])


def test_segment_kpis_deal_rows_by_table_size(feed, capsys):
    assert _largest_deal(feed_kpis.feed_kpi_by_segment_daily(feed), capsys) == 30


def test_clean_rows_are_dealt_by_table_size(feed, capsys):
    dictionary = spelling.spelling_dictionary(feed)
    assert _largest_deal(spelling.cleaned(feed, dictionary), capsys) == 30


def test_post_ctr_deals_rows_by_table_size(feed, capsys):
    assert _largest_deal(feed_kpis.ctr_by_post_daily(feed), capsys) == 30


def test_top_posts_deal_rows_by_table_size(feed, capsys):
    assert _largest_deal(feed_kpis.top_posts_daily(feed), capsys) == 30


def test_counts_of_a_post_meet_in_as_many_tasks_as_the_rows_need(feed, capsys):
    assert feed_kpis.ctr_by_post_daily(feed).rdd.getNumPartitions() == 30
    assert _deals(feed_kpis.top_posts_daily(feed), capsys) == [30, 30]


def test_users_of_one_post_are_spread_over_tasks_and_counted_once(feed):
    twice = feed.unionByName(feed)
    assert [tuple(r)[1:] for r in feed_kpis.ctr_by_post_daily(twice).collect()] == [(7, 300, 600, 0, 0.0)]


def test_viral_posts_deal_rows_by_table_size(feed, capsys):
    assert _largest_deal(feed_kpis.viral_post_share_daily(feed), capsys) == 30


def test_validation_deals_rows_by_table_size(feed, capsys):
    assert _largest_deal(quality.validate_feed_actions(feed).counts, capsys) == 30


def test_repeats_deal_rows_by_table_size(feed, messages, capsys):
    assert _largest_deal(quality.event_repeats_daily(feed, messages), capsys) == 30


def test_retention_deals_rows_by_table_size(feed, capsys):
    assert _largest_deal(audience.user_retention_daily(feed), capsys) == 30


def test_active_hours_deal_rows_by_table_size(spark, feed, messages, capsys):
    profiles = spark.createDataFrame([], "user_id long, valid_from date, clock_shift int")
    assert _largest_deal(rhythm.active_hours_local(feed, messages, profiles), capsys) == 31
