"""Maintenance of the daily summary table: repeats, gaps, audits, reconciliation.

Earlier loads only appended, so the history can hold exact repeated rows,
two versions of one slice, and missing days. These operators find and repair
that. A slice is one (event_date, merged_by, merge_category).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsecube.functions.dates import DateLike, to_date_value
from pulsecube.schemas import CUBE_MEASURES, SUMMARY_COLUMNS

SLICE_KEYS = ("event_date", "merged_by", "merge_category")


def dedupe_history(history: DataFrame) -> DataFrame:
    """One row per distinct row of the history, all nine columns compared."""
    return history.select(*SUMMARY_COLUMNS).distinct()


def latest_versions(loads: DataFrame) -> DataFrame:
    """One row per slice: the latest loaded, and of several loaded then the one with the greatest measures."""
    version = F.max(F.struct("loaded_at", *CUBE_MEASURES)).alias("version")
    return loads.groupBy(*SLICE_KEYS).agg(version).select(
        *SLICE_KEYS, *[f"version.{m}" for m in CUBE_MEASURES], "version.loaded_at")


def history_load_audit(history: DataFrame) -> DataFrame:
    """Per day: stored and distinct rows, slices, repeated and conflicting slices."""
    distinct_rows = history.groupBy(*SUMMARY_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    slices = distinct_rows.groupBy(*SLICE_KEYS).agg(
        F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_versions")
    )
    return slices.groupBy("event_date").agg(
        F.sum("_rows").alias("stored_rows"),
        F.sum("_versions").alias("distinct_rows"),
        F.count(F.lit(1)).alias("slices"),
        F.count_if(F.col("_rows") > 1).alias("repeated_slices"),
        F.count_if(F.col("_versions") > 1).alias("conflicting_slices"),
    )


def history_missing_days(history: DataFrame) -> DataFrame:
    """Days between the first and last stored day that have no row."""
    days = history.select("event_date").distinct()
    span = history.agg(F.min("event_date").alias("lo"), F.max("event_date").alias("hi")).where(
        F.col("lo").isNotNull()
    )
    calendar = span.select(F.explode(F.sequence("lo", "hi")).alias("event_date"))
    return calendar.join(days, "event_date", "left_anti")


def reconcile_history(
    history: DataFrame,
    computed: DataFrame,
    start: DateLike | None = None,
    end: DateLike | None = None,
) -> DataFrame:
    """Slices and measures where stored figures differ from recomputed ones.

    Stored figures sum every stored row of a slice (a slice loaded twice
    counts twice). A slice present on one side only has a null on the other.
    Both sides are reduced to one row per slice before they meet, and they
    meet in a union and one aggregation rather than a full outer join, so
    null categories match each other.
    """
    stored = history
    if start is not None:
        stored = stored.where(F.col("event_date") >= F.lit(to_date_value(start)))
    if end is not None:
        stored = stored.where(F.col("event_date") <= F.lit(to_date_value(end)))
    stored = stored.groupBy(*SLICE_KEYS).agg(*[F.sum(m).alias(m) for m in CUBE_MEASURES])

    def long(df: DataFrame, side: str) -> DataFrame:
        per_measure = F.array(
            *[F.struct(F.lit(m).alias("measure"), F.col(m).cast("long").alias("value")) for m in CUBE_MEASURES]
        )
        return df.select(*SLICE_KEYS, F.lit(side).alias("side"), F.inline(per_measure))

    both = long(stored, "stored").unionByName(long(computed.select(*SLICE_KEYS, *CUBE_MEASURES), "computed"))
    figures = both.groupBy(*SLICE_KEYS, "measure").agg(
        F.max(F.when(F.col("side") == "stored", F.col("value"))).alias("stored"),
        F.max(F.when(F.col("side") == "computed", F.col("value"))).alias("computed"),
        F.count_if(F.col("side") == "stored").alias("_in_stored"),
        F.count_if(F.col("side") == "computed").alias("_in_computed"),
    )
    differs = ~F.col("stored").eqNullSafe(F.col("computed")) | (F.col("_in_stored") == 0) | (
        F.col("_in_computed") == 0
    )
    return figures.where(differs).select(*SLICE_KEYS, "measure", "stored", "computed")
