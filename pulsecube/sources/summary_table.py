"""The daily summary table the activity-cube jobs maintain.

The table is a Parquet catalog table partitioned by ``event_date``, so a day
can be appended, replaced or emptied without touching any other day, and a
date filter on reads prunes whole partitions. Column order and types are those
of :data:`pulsecube.schemas.SUMMARY_TABLE_SCHEMA`.

Replacing days is done in two Spark writes: the new rows are first written to
a staging folder (so they are computed once and each day is either written
completely or not at all), then copied into the table with dynamic partition
overwrite. Days of the requested range that received no rows are emptied with
a static ``INSERT OVERWRITE ... PARTITION``.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsecube.functions.dates import DateLike, to_date_value
from pulsecube.schemas import CUBE_MEASURES, SUMMARY_COLUMNS, SUMMARY_TABLE_SCHEMA
from pulsecube.sources.workspace import path_exists

# Physical column order of the table: partition column last, as Spark stores it.
_STORAGE_COLUMNS = tuple(c for c in SUMMARY_COLUMNS if c != "event_date") + ("event_date",)
_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*(\.[A-Za-z_][A-Za-z0-9_]*)?$")


def _check_name(table: str) -> str:
    if not _NAME.match(table):
        raise ValueError(f"not a plain table name: {table!r}")
    return table


def create_summary_table(spark: SparkSession, table: str, location: str) -> None:
    """Create the nine-column summary table at ``location`` if it does not exist.

    Existing day partitions already stored at the location are registered, so
    the table can be attached to data an earlier run left behind.
    """
    _check_name(table)
    if "'" in location:
        raise ValueError("table location must not contain quotes")
    columns = ", ".join(
        f"{f.name} {f.dataType.simpleString()}"
        for f in SUMMARY_TABLE_SCHEMA.fields
        if f.name != "event_date"
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({columns}, event_date date) "
        f"USING parquet PARTITIONED BY (event_date) LOCATION '{location}'"
    )
    if path_exists(spark, location):
        spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")


def read_summary_table(spark: SparkSession, table: str) -> DataFrame:
    """All rows of the summary table in its declared column order."""
    return spark.table(_check_name(table)).select(*SUMMARY_COLUMNS)


def _conform(rows: DataFrame) -> DataFrame:
    """Rows cast to the table's types, in storage order."""
    types = {f.name: f.dataType for f in SUMMARY_TABLE_SCHEMA.fields}
    return rows.select(*[F.col(c).cast(types[c]).alias(c) for c in _STORAGE_COLUMNS])


def append_days(rows: DataFrame, table: str) -> None:
    """Append rows to the table; rows already stored for the same days stay."""
    _conform(rows).write.insertInto(_check_name(table), overwrite=False)


def _stored_days(spark: SparkSession, table: str) -> set[dt.date]:
    days = set()
    for row in spark.sql(f"SHOW PARTITIONS {table}").collect():
        value = row[0].split("=", 1)[1]
        if value != "__HIVE_DEFAULT_PARTITION__":
            days.add(dt.date.fromisoformat(value))
    return days


def latest_loaded_day(spark: SparkSession, table: str) -> dt.date | None:
    """The latest day that holds rows, or None for an empty table.

    Day partitions come from the catalog and are checked newest first with a
    read pruned to that day, so the cost does not grow with the number of
    days stored. A day emptied by a replace keeps its partition without rows
    and is passed over.
    """
    stored = read_summary_table(spark, table)
    for day in sorted(_stored_days(spark, table), reverse=True):
        if not stored.where(F.col("event_date") == F.lit(day)).isEmpty():
            return day
    return None


def overwrite_days(spark: SparkSession, staged: DataFrame, table: str) -> None:
    """Replace every day present in ``staged`` with its rows; other days stay as they are.

    ``staged`` should be rows already written to storage (for instance a
    staging folder read back), so that the rows are not recomputed and each
    day's partition is replaced in a single commit.
    """
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode", None)
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        _conform(staged).write.insertInto(_check_name(table), overwrite=True)
    finally:
        if previous is None:
            spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
        else:
            spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


def replace_days(
    spark: SparkSession,
    rows: DataFrame,
    table: str,
    start: DateLike,
    end: DateLike,
    staging: str,
) -> DataFrame:
    """Make the table's days ``start`` through ``end`` hold exactly ``rows``.

    ``rows`` must only hold days inside the range. Days of the range without
    rows end up empty; days outside the range are not touched. Running the
    same replacement again leaves the table unchanged. ``staging`` is a fresh
    folder for this run. Returns the staged rows.
    """
    _check_name(table)
    lo, hi = to_date_value(start), to_date_value(end)
    _conform(rows).write.mode("errorifexists").parquet(staging)
    staged = spark.read.schema(SUMMARY_TABLE_SCHEMA).parquet(staging).select(*_STORAGE_COLUMNS)
    written = {
        r.event_date for r in staged.select("event_date").distinct().collect()
    }
    outside = {d for d in written if d < lo or d > hi}
    if outside:
        raise ValueError(f"rows outside the replaced range: {sorted(outside)[:3]}")
    if written:
        overwrite_days(spark, staged, table)
    stale = sorted(d for d in _stored_days(spark, table) if lo <= d <= hi and d not in written)
    if stale:
        view = f"_empty_{table.replace('.', '_')}"
        staged.where(F.lit(False)).createOrReplaceTempView(view)
        measures = ", ".join(("merged_by", "merge_category") + CUBE_MEASURES)
        for day in stale:
            spark.sql(
                f"INSERT OVERWRITE TABLE {table} PARTITION (event_date = DATE'{day.isoformat()}') "
                f"SELECT {measures} FROM {view}"
            )
            spark.sql(
                f"ALTER TABLE {table} DROP IF EXISTS PARTITION (event_date = DATE'{day.isoformat()}')"
            )
        spark.catalog.dropTempView(view)
    return staged.select(*SUMMARY_COLUMNS)
