"""Demographic labels used by the activity cube.

Both labels are total: every input, null included, gets a label. An unknown or
null gender is ``female`` and a null age is ``old aged``, because the last
branch of each rule catches everything the earlier ones do not.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Age bands as (label, exclusive upper bound in years), youngest first; an age
# at or above the last bound, or a null age, gets AGE_BAND_REST.
AGE_BANDS: tuple[tuple[str, int], ...] = (
    ("children", 12),
    ("younger_adolescence", 15),
    ("older_adolescence", 18),
    ("adult", 45),
    ("middle-aged", 60),
    ("elderly", 75),
)
AGE_BAND_REST = "old aged"


def gender_label(gender: Column | str = "gender", male_code: int = 1) -> Column:
    """``male`` for the male code, ``female`` for anything else, null included."""
    col = F.col(gender) if isinstance(gender, str) else gender
    return F.when(col == male_code, F.lit("male")).otherwise(F.lit("female"))


def age_band(
    age: Column | str = "age",
    bands: Sequence[tuple[str, int]] = AGE_BANDS,
    rest: str = AGE_BAND_REST,
) -> Column:
    """Band label of an age in years; negative ages fall in the first band."""
    col = F.col(age) if isinstance(age, str) else age
    expr = None
    for label, upper in bands:
        cond = col < upper
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(rest)) if expr is not None else F.lit(rest)
