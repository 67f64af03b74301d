"""What a user's profile said on a given day.

A profile version holds from its first day until the user's next version. The
join takes rows that are already aggregated per user and time, so an account
with very many events meets its few versions in a few rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def profile_periods(profiles: DataFrame, columns: list[str]) -> DataFrame:
    """One row per user and version: profile_user, valid_from, valid_until (exclusive; null: open) and ``columns``.

    Of several versions for one day the greatest holds, compared by
    ``columns`` in order with nulls lowest.
    """
    versions = profiles.groupBy(F.col("user_id").alias("profile_user"), "valid_from").agg(
        F.max(F.struct(*columns)).alias("profile")
    )
    following = Window.partitionBy("profile_user").orderBy("valid_from")
    return versions.select(
        "profile_user", "valid_from", F.lead("valid_from").over(following).alias("valid_until"), "profile.*"
    )


def with_profile(rows: DataFrame, profiles: DataFrame, columns: list[str]) -> DataFrame:
    """``rows`` with ``columns`` of the profile that their user_id had on their event_date; null without one."""
    periods = profile_periods(profiles, columns)
    holds = (
        (F.col("user_id") == F.col("profile_user"))
        & (F.col("event_date") >= F.col("valid_from"))
        & (F.col("valid_until").isNull() | (F.col("event_date") < F.col("valid_until")))
    )
    return rows.join(periods, holds, "left").drop("profile_user", "valid_from", "valid_until")
