"""Deliveries of a whole day, made visible together by a manifest.

Each run writes its reports to a folder of its own and adds its manifest last.
The latest manifest of a day names the valid delivery, so readers never see
half a run, a repeated run replaces the one before, and other days stay.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

MANIFEST_SCHEMA = "deliverable string, report_day date, rows bigint, folder string, finished_at timestamp_ntz"


def commit(spark: SparkSession, output: str, day: dt.date, rows: dict[str, int], folder: str) -> None:
    """Make the delivery in ``folder`` the valid one of ``day``."""
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    manifest = spark.createDataFrame([(name, day, count, folder, now) for name, count in rows.items()], MANIFEST_SCHEMA)
    manifest.coalesce(1).write.mode("append").parquet(f"{output}/manifest")


def deliveries(spark: SparkSession, output: str) -> DataFrame:
    """The valid delivery of each day in ``output``: deliverable, report_day, rows and folder."""
    latest = Window.partitionBy("report_day").orderBy(F.desc("finished_at"), "folder")
    return (
        spark.read.schema(MANIFEST_SCHEMA).parquet(f"{output}/manifest")
        .withColumn("place", F.dense_rank().over(latest)).where("place = 1")
        .select("deliverable", "report_day", "rows", "folder")
    )
