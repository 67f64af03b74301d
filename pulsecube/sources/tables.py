"""Scans of the event tables with their declared schemas.

The readers never infer types: feed and message events are read with the
schemas in :mod:`pulsecube.schemas`, so a file with a drifted column type fails
loudly at the scan instead of silently changing results. ``reject_unusable``
drops the rows every job relies on never seeing: rows without a user or a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsecube.schemas import (
    FEED_ACTIONS_SCHEMA,
    MESSAGE_ACTIONS_SCHEMA,
    SUMMARY_TABLE_SCHEMA,
)


def table_path(folder: str, name: str) -> str:
    """Location of a named Parquet table inside a folder of tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def reject_unusable(df: DataFrame) -> DataFrame:
    """Keep only rows with a user and an event time."""
    return df.where(F.col("user_id").isNotNull() & F.col("time").isNotNull())


def read_feed_actions(spark: SparkSession, path: str, *, raw: bool = False) -> DataFrame:
    """Feed events with the declared schema; unusable rows dropped unless ``raw``."""
    df = spark.read.schema(FEED_ACTIONS_SCHEMA).parquet(path)
    return df if raw else reject_unusable(df)


def read_message_actions(spark: SparkSession, path: str, *, raw: bool = False) -> DataFrame:
    """Message events with the declared schema; unusable rows dropped unless ``raw``."""
    df = spark.read.schema(MESSAGE_ACTIONS_SCHEMA).parquet(path)
    return df if raw else reject_unusable(df)


def read_cube_history(spark: SparkSession, path: str) -> DataFrame:
    """A flat (unpartitioned) copy of the summary table."""
    return spark.read.schema(SUMMARY_TABLE_SCHEMA).parquet(path)


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """The generic event stream table (event_id, ts, user_id, event_type, value, props)."""
    return spark.read.parquet(path)
