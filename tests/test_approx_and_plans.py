"""Approximate counts stay within bounds; plans push filters down and stay in the JVM."""

import datetime as dt

import pytest

from pulsecube import jobs
from pulsecube.operators.feed_kpis import feed_kpi_by_segment_daily, feed_kpi_daily
from pulsecube.operators.messenger import message_kpi_daily
from pulsecube.sources.tables import read_feed_actions, read_message_actions, table_path


def within(estimate, exact):
    return abs(estimate - exact) <= max(0.05 * exact, 1)


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_approx_dau_daily(spark, folder):
    approx = {r.event_date: r for r in jobs.approx_dau_daily(spark, folder).collect()}
    exact = {r.event_date: r for r in feed_kpi_daily(read_feed_actions(spark, table_path(folder, "feed_actions"))).collect()}
    assert approx.keys() == exact.keys()
    for day, row in exact.items():
        assert within(approx[day].dau_estimate, row.dau)
        assert (approx[day].views, approx[day].likes) == (row.views, row.likes)


def test_approx_dau_by_segment(spark, folder):
    approx = {(r[0], r[1], r[2]): r[3] for r in jobs.approx_dau_by_segment_daily(spark, folder).collect()}
    feed = read_feed_actions(spark, table_path(folder, "feed_actions"))
    exact = {(r[0], r[1], r[2]): r[3] for r in feed_kpi_by_segment_daily(feed).collect()}
    assert approx.keys() == exact.keys()
    assert all(within(approx[k], v) for k, v in exact.items())


def test_approx_message_reach(spark, folder):
    approx = {r.event_date: r for r in jobs.approx_message_reach_daily(spark, folder).collect()}
    messages = read_message_actions(spark, table_path(folder, "message_actions"))
    exact = {r.event_date: r for r in message_kpi_daily(messages).collect()}
    assert approx.keys() == exact.keys()
    for day, row in exact.items():
        assert approx[day].messages == row.messages
        assert within(approx[day].senders_estimate, row.senders)
        assert within(approx[day].receivers_estimate, row.receivers)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_filter_reaches_the_scan(spark, sf001):
    plan = _plan(jobs.daily_activity_cube(spark, sf001, day=dt.date(2024, 12, 31)))
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line]
    assert len(scans) == 2
    for scan in scans:
        pushed = scan[scan.index("PushedFilters"):]
        assert "GreaterThanOrEqual(time,2024-12-31T00:00)" in pushed
        assert "LessThan(time," in pushed
        read_schema = scan[scan.index("ReadSchema"):]
        assert "post_id" not in read_schema and "country" not in read_schema


def test_no_python_in_any_plan(spark, sf001):
    for name in ("daily_activity_cube", "app_user_daily", "week_over_week", "feed_kpi_by_segment_daily",
                 "message_kpi_daily", "cube_history_reconcile", "feed_actions_validation"):
        plan = _plan(getattr(jobs, name)(spark, sf001))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, name


def test_cube_plan_has_two_shuffles(spark, sf001):
    plan = _plan(jobs.daily_activity_cube(spark, sf001, day=dt.date(2024, 12, 31)))
    assert plan.count("Exchange hashpartitioning") == 2
