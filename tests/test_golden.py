"""A small hand-worked case with every figure worked out by hand.

The rows are made up for the test. User 1 has two devices and a CTR on a
rounding tie (1/8); users 2 and 3 share a segment and both write to user 1;
user 3 has no feed activity, user 4 has a like but no view, and user 5 only
receives messages.
"""

import datetime as dt

import pytest

from pulsecube.operators import activity, app_report, comparison, cube, feed_kpis
from pulsecube.plans.app_report import app_daily_report
from pulsecube.plans.feed_report import feed_daily_report

from tests.helpers import assert_same_rows, expand_counts, feed_frame, message_frame, ts

FEED = """
1,2,10,view,2022-07-25 23:59:59,0,18,Android,RU,organic
1,2,10,view,2022-07-26 00:00:00,0,18,Android,RU,organic
4,2,11,view,2022-08-01 10:00:00,0,18,Android,RU,organic
1,2,11,like,2022-08-01 10:01:00,0,18,Android,RU,organic
4,1,11,view,2022-08-02 10:00:00,1,17,iOS,RU,ads
2,1,11,like,2022-08-02 10:01:00,1,17,iOS,RU,ads
1,2,12,view,2022-08-07 10:00:00,0,18,Android,RU,organic
4,2,13,view,2022-08-08 10:00:00,0,18,Android,RU,organic
1,2,13,like,2022-08-08 10:01:00,0,18,Android,RU,organic
8,1,14,view,2022-08-09 00:00:00,1,17,iOS,RU,ads
1,1,14,like,2022-08-09 09:00:00,1,17,iOS,RU,ads
2,1,15,view,2022-08-09 12:00:00,1,17,Android,RU,ads
2,2,14,view,2022-08-09 13:00:00,0,18,Android,RU,organic
1,4,14,like,2022-08-09 14:00:00,1,75,iOS,KZ,organic
1,2,14,like,2022-08-09 23:59:59,0,18,Android,RU,organic
1,2,15,view,2022-08-10 00:00:00,0,18,Android,RU,organic
"""

MESSAGES = """
1,1,2,2022-08-02 11:00:00,1,17,iOS,RU,ads
2,1,2,2022-08-09 11:00:00,1,17,iOS,RU,ads
1,1,5,2022-08-09 11:05:00,1,17,iOS,RU,ads
1,2,1,2022-08-09 11:10:00,0,18,Android,RU,organic
2,3,1,2022-08-09 11:15:00,0,44,Android,BY,organic
"""

AS_OF = dt.date(2022, 8, 10)
DAY = dt.date(2022, 8, 9)
D = dt.date


@pytest.fixture(scope="module")
def feed(spark):
    return feed_frame(spark, expand_counts(FEED, [int, int, str, ts, int, int, str, str, str]))


@pytest.fixture(scope="module")
def messages(spark):
    return message_frame(spark, expand_counts(MESSAGES, [int, int, ts, int, int, str, str, str]))


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_message_contacts(messages):
    assert_same_rows(rows(activity.message_contacts_daily(messages, DAY)), [
        (DAY, 1, 3, 2, 3, 2),
        (DAY, 2, 1, 1, 2, 1),
        (DAY, 3, 2, 1, 0, 0),
        (DAY, 5, 0, 0, 1, 1),
    ])


def test_daily_activity_cube(feed, messages):
    assert_same_rows(rows(cube.daily_activity_cube(feed, messages, DAY)), [
        (DAY, "gender", "female", 2, 1, 3, 3, 1, 2),
        (DAY, "gender", "male", 10, 2, 3, 3, 2, 2),
        (DAY, "age", "adult", 2, 1, 3, 3, 1, 2),
        (DAY, "age", "old aged", 0, 1, 0, 0, 0, 0),
        (DAY, "age", "older_adolescence", 10, 1, 3, 3, 2, 2),
        (DAY, "os", "Android", 4, 1, 3, 3, 1, 2),
        (DAY, "os", "iOS", 8, 2, 3, 3, 2, 2),
    ])


def test_feed_kpi_trend_and_day(feed):
    assert_same_rows(rows(feed_kpis.feed_kpi_trend(feed, AS_OF)), [
        (D(2022, 8, 2), 1, 4, 2, 0.5),
        (D(2022, 8, 7), 1, 1, 0, 0.0),
        (D(2022, 8, 8), 1, 4, 1, 0.25),
        (D(2022, 8, 9), 3, 12, 3, 0.25),
    ])
    assert rows(feed_kpis.feed_kpi_day(feed, DAY)) == [(DAY, 3, 12, 3, 0.25)]


def test_app_user_daily(feed, messages):
    aug, jul = D(2022, 8, 1), D(2022, 7, 1)
    assert_same_rows(rows(app_report.app_user_daily(feed, messages, AS_OF)), [
        (D(2022, 7, 26), jul, 2, "RU", "organic", 1, 0, 0.0, 0, 0.0),
        (D(2022, 8, 1), aug, 2, "RU", "organic", 4, 1, 0.25, 0, 0.0),
        (D(2022, 8, 2), aug, 1, "RU", "ads", 4, 2, 0.5, 1, 1.0),
        (D(2022, 8, 7), aug, 2, "RU", "organic", 1, 0, 0.0, 0, 0.0),
        (D(2022, 8, 8), aug, 2, "RU", "organic", 4, 1, 0.25, 0, 0.0),
        (DAY, aug, 1, "RU", "ads", 8, 1, 0.12, 3, 3.0),
        (DAY, aug, 1, "RU", "ads", 2, 0, 0.0, 3, 3.0),
        (DAY, aug, 2, "RU", "organic", 2, 1, 0.5, 1, 1.0),
        (DAY, aug, 4, "KZ", "organic", 0, 1, None, 0, 0.0),
    ])


def test_app_kpi_latest(feed, messages):
    got = rows(app_report.app_kpi_latest(app_report.app_user_daily(feed, messages, AS_OF)))
    assert len(got) == 1
    day, user_rows, views, likes, mean_ctr, msgs, per_user, ads, organic = got[0]
    assert (day, user_rows, views, likes, msgs) == (DAY, 4, 12, 3, 7)
    assert mean_ctr == pytest.approx(0.206667, abs=1e-6)
    assert per_user == pytest.approx(1.75)
    assert (ads, organic) == (0.5, 0.5)


def test_week_over_week_and_pct(feed, messages):
    wow = comparison.week_over_week(app_report.app_user_daily(feed, messages, AS_OF))
    assert_same_rows(rows(wow), [
        ("Previous_week", 2.0, 8.0, 3.0, 0.375, 0.5),
        ("This_week", 5.0, 16.0, 4.0, 0.2175, 1.4),
        ("Difference", 3.0, 8.0, 1.0, -0.1575, 0.9),
    ])
    assert_same_rows(rows(comparison.week_over_week_pct(wow)), [
        ("user_rows", 150.0),
        ("views", 100.0),
        ("likes", 33.33),
        ("mean_ctr", -42.0),
        ("messages_per_user", 180.0),
    ])


def test_feed_report_text(feed):
    report = feed_daily_report(feed, AS_OF)
    (text,) = report.summary.select("text").first()
    assert text.split("\n") == [
        "News feed figures for yesterday:", "", "DAU: 3", "Views: 12", "Likes: 3", "CTR: 0.25",
    ]
    series = rows(report.series.where("event_date = '2022-08-09'"))
    assert sorted(series) == sorted([
        (DAY, "dau", 3.0), (DAY, "ctr", 0.25), (DAY, "views", 12.0), (DAY, "likes", 3.0),
    ])


def test_app_report_text(feed, messages):
    report = app_daily_report(feed, messages, AS_OF)
    (text,) = report.headline.select("text").first()
    assert text.split("\n") == [
        "_" * 15,
        "App key figures for yesterday:",
        "",
        "DAU: 4",
        "Views: 12",
        "Likes: 3",
        "CTR: 20.67%",
        "Messages (total): 7",
        "Messages per user: 1.75",
        "-" * 15,
        "Organic users: 50.0%",
        "Ads users: 50.0%",
    ]
