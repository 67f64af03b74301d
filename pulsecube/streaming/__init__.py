"""Structured Streaming versions of the daily jobs, kept current as events arrive."""

from pulsecube.streaming.incremental import (
    PartialAggregate,
    activity_cube_stream,
    app_user_daily_stream,
    feed_kpi_stream,
    message_kpi_stream,
    reply_times_stream,
)

__all__ = [
    "PartialAggregate",
    "activity_cube_stream",
    "app_user_daily_stream",
    "feed_kpi_stream",
    "message_kpi_stream",
    "reply_times_stream",
]
