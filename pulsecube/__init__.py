"""pulsecube: product analytics for an app with a news feed and a messenger.

The library turns raw feed and message event tables into per-user daily
activity, demographic activity cubes, feed and app KPI reports, week-over-week
comparisons, data-quality checks and maintenance jobs for the daily summary
table. Every job is a lazy Spark DataFrame plan built from Spark's own
operators, so it runs unchanged from a laptop to a large cluster.
"""

from pulsecube.schemas import (
    CUBE_MEASURES,
    FEED_ACTIONS_SCHEMA,
    MESSAGE_ACTIONS_SCHEMA,
    SUMMARY_TABLE_SCHEMA,
)

__all__ = [
    "CUBE_MEASURES",
    "FEED_ACTIONS_SCHEMA",
    "MESSAGE_ACTIONS_SCHEMA",
    "SUMMARY_TABLE_SCHEMA",
]
