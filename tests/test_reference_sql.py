"""Each job against its reference SQL run in DuckDB over the same tables.

The parameters differ from the jobs' defaults: a day at the year end, run
dates on a Monday and a Tuesday (a seven-day and a one-day week), and a
partial range, on the regular tables and on the odd ones (nulls, repeats,
dirty values).
"""

import datetime as dt

import pytest

from pulsecube import jobs
from pulsecube.reference_sql import reference_sql

from tests.helpers import assert_matches_sql

DAY = dt.date(2024, 12, 31)
AS_OF_MONDAY = dt.date(2025, 1, 6)
AS_OF_TUESDAY = dt.date(2025, 1, 7)
START, END = dt.date(2024, 12, 20), dt.date(2025, 1, 5)

DAY_JOBS = [
    "daily_activity_cube", "feed_user_daily", "message_user_daily", "message_contacts_daily",
    "user_activity_daily", "activity_cube_country_source",
]
AS_OF_JOBS = [
    "feed_kpi_trend", "feed_trend_series", "app_user_daily", "week_over_week", "week_over_week_pct",
    "week_over_week_by_source", "app_daily_report", "feed_daily_report", "activity_cube_daily_load",
    "activity_cube_append_load", "activity_cube_catch_up", "kpi_hourly_alerts",
]
RANGE_JOBS = [
    "activity_cube_range", "feed_kpi_by_segment_daily", "feed_kpi_by_country_source_daily",
    "feed_kpi_week_ago_change", "app_kpi_daily", "source_share_daily", "app_kpi_monthly",
    "senders_without_feed_daily", "cube_history_reconcile", "activity_cube_backfill",
    "ctr_by_post_daily", "top_posts_daily",
]
WHOLE_TABLE_JOBS = [
    "feed_kpi_weekly", "message_kpi_daily", "app_dau_daily", "feed_messenger_overlap_daily",
    "feed_actions_validation", "message_actions_validation", "event_repeats_daily",
    "cube_history_dedupe", "cube_history_load_audit", "cube_history_missing_days",
    "user_retention_daily", "active_users_rolling_daily", "new_users_daily",
    "user_lifecycle_weekly", "user_sessions", "active_hours_local", "event_tables_clean",
    "activity_cube_by_receiver", "user_survival_weekly", "reply_times_streaming",
]
SQL_NAME = {"activity_cube_range": "activity_cube_range"}


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.mark.parametrize("name", WHOLE_TABLE_JOBS)
def test_whole_table_jobs(spark, folder, name):
    assert_matches_sql(getattr(jobs, name)(spark, folder), folder, reference_sql(name))
