"""Number formatting for report text.

``fixed_decimals`` prints a correctly rounded fraction with a fixed number of
decimals, ``with_thousands`` prints an integer with comma separators, and
``rounded_text`` prints a value rounded to some places in its shortest form
(50.0, 20.67), which is how the app report shows percentages.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pulsecube.functions.numeric import round_half_even


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fixed_decimals(value: Column | str, places: int = 2, null_as: float = 0.0) -> Column:
    """Value printed with exactly ``places`` decimals and no separators."""
    pattern = "0." + "0" * places if places > 0 else "0"
    value = F.coalesce(_col(value).cast("double"), F.lit(null_as))
    return F.call_function("format_number", value, F.lit(pattern))


def with_thousands(value: Column | str) -> Column:
    """Integer printed in full with comma thousands separators."""
    return F.format_number(_col(value).cast("long"), 0)


def rounded_text(value: Column | str, places: int = 2) -> Column:
    """Value rounded with ties to even and printed in its shortest decimal form."""
    return round_half_even(_col(value).cast("double"), places).cast("string")
