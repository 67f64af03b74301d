"""Intermediate tables and size-checked broadcasts shared by the operators of this package."""

from __future__ import annotations

import ctypes
from collections.abc import Iterable, Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsecube.sources.workspace import run_folder

BROADCAST_ROWS = 200_000

Batch = TypeVar("Batch")


def give_back_memory() -> None:
    """Return memory that Arrow and the C library hold but no longer use to the system."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc only
    if trim:
        trim(0)


def frugal(batches: Iterable[Batch]) -> Iterator[Batch]:
    """``batches``, giving unused memory back before the first and after each one.

    Spark keeps Python workers for later jobs, and what earlier jobs freed would stay with them.
    """
    give_back_memory()
    for batch in batches:
        yield batch
        del batch
        give_back_memory()


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a fresh shared folder and read back.

    Later steps then start from files every executor can read, so a lost
    executor never repeats the work before them.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, most_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``most_rows`` rows; else left to a shuffled join.

    Meant for narrow tables that are cheap to count, such as per-source figures.
    """
    return F.broadcast(df) if df.limit(most_rows + 1).count() <= most_rows else df


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")
