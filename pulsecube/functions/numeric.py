"""Ratios and rounding that behave the same on every engine the reports meet.

Ratios with a zero denominator are null instead of infinite or NaN, so means
skip them. Rounding scales the double, rounds ties to even and scales back,
which is what the report figures are defined by (1/8 at two places is 0.12).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` as a double; null when the denominator is 0 or null."""
    num = _col(numerator).cast("double")
    den = _col(denominator).cast("double")
    return F.when(den != 0, num / den)


def round_half_even(value: Column | str, places: int) -> Column:
    """Scale by 10**places, round to an integer with ties to even, scale back."""
    scale = float(10**places)
    return F.rint(_col(value) * F.lit(scale)) / F.lit(scale)
