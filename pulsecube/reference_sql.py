"""Reference SQL: queries restated in plain SQL, used to test the Spark plans.

Each ``.sql`` file sits beside the module whose job it restates and is named
after the table it computes. The SQL reads tables named like the inputs
(``feed_actions``, ``message_actions``, ``activity_cube_history``) and is
written in a portable dialect that DuckDB runs. Date parameters appear as
``${as_of}``, ``${day}``, ``${start}`` and ``${end}`` and are replaced by SQL
date expressions; :data:`DEFAULT_PARAMETERS` restates the jobs' defaults (run
date after the latest event day, whole tables).
"""

from __future__ import annotations

import datetime as dt
from pathlib import Path
from string import Template

PACKAGE_DIR = Path(__file__).resolve().parent

# The day after the latest event day of either table: the jobs' default run date.
LATEST_AS_OF = (
    "(SELECT CAST(max(CAST(time AS DATE)) + 1 AS DATE) FROM ("
    "SELECT time FROM feed_actions WHERE user_id IS NOT NULL AND time IS NOT NULL "
    "UNION ALL "
    "SELECT time FROM message_actions WHERE user_id IS NOT NULL AND time IS NOT NULL) AS t)"
)

DEFAULT_PARAMETERS = {
    "as_of": LATEST_AS_OF,
    "day": f"CAST({LATEST_AS_OF} - 1 AS DATE)",
    "start": "DATE '0001-01-01'",
    "end": "DATE '9999-12-31'",
}


def date_literal(value: dt.date | str) -> str:
    """A SQL date literal."""
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return f"DATE '{value.isoformat()}'"


def available() -> list[str]:
    """Names of all reference queries in the package."""
    return sorted(p.stem for p in PACKAGE_DIR.rglob("*.sql"))


def reference_sql(name: str, **params: dt.date | str) -> str:
    """The reference SQL ``name`` with date parameters filled in.

    Parameters not given take :data:`DEFAULT_PARAMETERS`; dates and ISO strings
    become date literals, other strings are used as SQL expressions.
    """
    matches = list(PACKAGE_DIR.rglob(f"{name}.sql"))
    if len(matches) != 1:
        raise KeyError(f"no single reference query named {name!r}")
    values = dict(DEFAULT_PARAMETERS)
    for key, value in params.items():
        if isinstance(value, dt.date):
            values[key] = date_literal(value)
        elif isinstance(value, str) and len(value) == 10 and value[4] == "-":
            values[key] = date_literal(value)
        else:
            values[key] = str(value)
    if "day" not in params and "as_of" in params:
        values["day"] = f"CAST({values['as_of']} - 1 AS DATE)"
    return Template(matches[0].read_text()).substitute(values)
