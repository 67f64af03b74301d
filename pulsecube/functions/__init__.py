"""Column expressions shared by the jobs: labels, ratios, rounding, dates, text."""

from pulsecube.functions.dates import (
    day_of,
    month_start,
    time_in_days,
    to_date_value,
    week_end_sunday,
    week_start_monday,
)
from pulsecube.functions.labels import AGE_BANDS, age_band, gender_label
from pulsecube.functions.numeric import round_half_even, safe_ratio
from pulsecube.functions.text import fixed_decimals, rounded_text, with_thousands

__all__ = [
    "AGE_BANDS",
    "age_band",
    "day_of",
    "fixed_decimals",
    "gender_label",
    "month_start",
    "round_half_even",
    "rounded_text",
    "safe_ratio",
    "time_in_days",
    "to_date_value",
    "week_end_sunday",
    "week_start_monday",
    "with_thousands",
]
