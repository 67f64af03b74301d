"""Labels, rounding, formatting and calendar helpers at their boundaries."""

import datetime as dt

from pyspark.sql import functions as F

from pulsecube.functions import (
    age_band,
    fixed_decimals,
    gender_label,
    round_half_even,
    rounded_text,
    safe_ratio,
    week_end_sunday,
    week_start_monday,
    with_thousands,
)
from pulsecube.functions.dates import time_in_days
from pulsecube.operators.feed_kpis import pct_change


def test_age_band_boundaries(spark):
    ages = [11, 12, 14, 15, 17, 18, 44, 45, 59, 60, 74, 75, -1, 0, 99, None]
    df = spark.createDataFrame([(a,) for a in ages], "age int")
    got = dict(df.select("age", age_band("age").alias("band")).collect())
    assert got[11] == "children" and got[12] == "younger_adolescence"
    assert got[14] == "younger_adolescence" and got[15] == "older_adolescence"
    assert got[17] == "older_adolescence" and got[18] == "adult"
    assert got[44] == "adult" and got[45] == "middle-aged"
    assert got[59] == "middle-aged" and got[60] == "elderly"
    assert got[74] == "elderly" and got[75] == "old aged"
    assert got[-1] == "children" and got[0] == "children" and got[99] == "old aged"
    assert got[None] == "old aged"


def test_gender_label(spark):
    df = spark.createDataFrame([(1,), (0,), (2,), (None,)], "gender int")
    got = [r[0] for r in df.select(gender_label("gender")).collect()]
    assert got == ["male", "female", "female", "female"]


def test_round_half_even_and_ratio(spark):
    df = spark.createDataFrame([(1, 8), (3, 8), (23, 40), (1, 0), (0, 0)], "a long, b long")
    got = [r[0] for r in df.select(round_half_even(safe_ratio("a", "b"), 2)).collect()]
    assert got == [0.12, 0.38, 0.57, None, None]


def test_pct_change(spark):
    df = spark.createDataFrame([(3.0, 2.0), (4.0, 3.0), (1.0, 0.0), (None, 1.0)], "v double, b double")
    got = [r[0] for r in df.select(pct_change(F.col("v"), F.col("b"))).collect()]
    assert got[0] == 50.0 and got[1] == 33.33 and got[2] is None and got[3] is None


def test_text_formats(spark):
    df = spark.createDataFrame([(0.125, 1234567, 0.5), (None, 0, 0.2067)], "x double, n long, p double")
    got = df.select(
        fixed_decimals("x", 2), with_thousands("n"), rounded_text(F.col("p") * 100.0, 2)
    ).collect()
    assert tuple(got[0]) == ("0.12", "1,234,567", "50.0")
    assert tuple(got[1]) == ("0.00", "0", "20.67")


def test_weeks_across_year_end(spark):
    days = [dt.date(2024, 12, 30), dt.date(2025, 1, 5), dt.date(2025, 1, 6), dt.date(2024, 12, 29)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = df.select(week_start_monday("d"), week_end_sunday("d")).collect()
    assert tuple(got[0]) == (dt.date(2024, 12, 30), dt.date(2025, 1, 5))
    assert tuple(got[1]) == (dt.date(2024, 12, 30), dt.date(2025, 1, 5))
    assert tuple(got[2]) == (dt.date(2025, 1, 6), dt.date(2025, 1, 12))
    assert tuple(got[3]) == (dt.date(2024, 12, 23), dt.date(2024, 12, 29))


def test_day_range_includes_both_midnight_edges(spark):
    times = ["2024-12-31 00:00:00", "2024-12-31 23:59:59.999999", "2025-01-01 00:00:00", "2024-12-30 23:59:59.999999"]
    df = spark.createDataFrame([(t,) for t in times], "t string").select(
        F.to_timestamp_ntz("t").alias("time")
    )
    kept = df.where(time_in_days(df, "2024-12-31", "2024-12-31")).count()
    assert kept == 2
