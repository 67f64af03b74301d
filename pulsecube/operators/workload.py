"""How many tasks a grouping of many small groups needs.

Spark sizes tasks by their compressed bytes. Event rows compress so well that a
task of ordinary size can hold millions of groups, whose memory then grows with
the table. Rows dealt out by a key of the grouping among ``tasks_for`` tasks
keep every task at the same size, and groups stay whole within a task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

ROWS_PER_TASK = 500_000


def tasks_for(*tables: DataFrame) -> int:
    """Tasks that get about ``ROWS_PER_TASK`` rows of ``tables`` each; small tables still use several cores."""
    share = sum(table.count() for table in tables) / ROWS_PER_TASK
    cores = tables[0].sparkSession.sparkContext.defaultParallelism
    return max(1, math.ceil(share), min(cores, math.ceil(10 * share)))
