"""Data-quality checks of the raw event tables.

Each rule counts the rows that break it; a row can break several rules. Exact
repeats are found by grouping on every column (nulls group together), so the
whole check is one aggregation: rule flags are evaluated on the group keys
and weighted by the group's row count.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsecube.functions.dates import day_of
from pulsecube.operators.workload import tasks_for

KNOWN_ACTIONS = ("view", "like")
KNOWN_SOURCES = ("ads", "organic")


def _not_in(col: str, values: tuple[str, ...]) -> Column:
    return F.col(col).isNull() | ~F.col(col).isin(*values)


def feed_rules() -> dict[str, Column]:
    """Rules of a feed row, each a predicate that is true when the row breaks it."""
    return {
        "null_user_id": F.col("user_id").isNull(),
        "null_time": F.col("time").isNull(),
        "unknown_action": _not_in("action", KNOWN_ACTIONS),
        "null_post_id": F.col("post_id").isNull(),
        "unknown_source": _not_in("source", KNOWN_SOURCES),
    }


def message_rules() -> dict[str, Column]:
    """Rules of a message row, each a predicate that is true when the row breaks it."""
    return {
        "null_user_id": F.col("user_id").isNull(),
        "null_time": F.col("time").isNull(),
        "null_reciever_id": F.col("reciever_id").isNull(),
        "self_message": F.coalesce(F.col("reciever_id") == F.col("user_id"), F.lit(False)),
        "unknown_source": _not_in("source", KNOWN_SOURCES),
    }


def _copies(rows: DataFrame) -> DataFrame:
    """Each distinct row once (nulls equal) with its number of copies in ``_n``."""
    dealt = rows.repartition(tasks_for(rows), *rows.columns)
    return dealt.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_n"))


def rule_counts(raw: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """One row per rule (and ``repeated_row``) with the number of rows breaking it."""
    totals = _copies(raw).agg(
        *[F.sum(F.when(pred, F.col("_n")).otherwise(0)).alias(name) for name, pred in rules.items()],
        F.sum(F.col("_n") - 1).alias("repeated_row"),
    )
    names = [*rules, "repeated_row"]
    per_rule = F.array(
        *[
            F.struct(F.lit(n).alias("rule"), F.coalesce(F.col(n), F.lit(0)).cast("long").alias("rows"))
            for n in names
        ]
    )
    return totals.select(F.inline(per_rule))


@dataclass(frozen=True)
class Validation:
    """Outcome of checking a raw event table.

    ``accepted`` holds every row with a user and a time, unchanged;
    ``quarantined`` holds the others with the list of rules each breaks;
    ``counts`` has one row per rule.
    """

    accepted: DataFrame
    quarantined: DataFrame
    counts: DataFrame


def _validate(raw: DataFrame, rules: Mapping[str, Column]) -> Validation:
    usable = F.col("user_id").isNotNull() & F.col("time").isNotNull()
    broken = F.filter(
        F.array(*[F.when(pred, F.lit(name)) for name, pred in rules.items()]),
        lambda x: x.isNotNull(),
    )
    # Equal rows are quarantined together, so their repeats can be told apart here.
    copies = Window.partitionBy(*raw.columns).orderBy(F.lit(1))
    repeated = F.when(F.row_number().over(copies) > 1, F.array(F.lit("repeated_row"))).otherwise(F.array())
    quarantined = raw.where(~usable).withColumn("broken_rules", F.concat(broken, repeated))
    return Validation(
        accepted=raw.where(usable),
        quarantined=quarantined,
        counts=rule_counts(raw, rules),
    )


def validate_feed_actions(raw: DataFrame) -> Validation:
    """Check raw feed rows; see :func:`feed_rules`."""
    return _validate(raw, feed_rules())


def validate_message_actions(raw: DataFrame) -> Validation:
    """Check raw message rows; see :func:`message_rules`."""
    return _validate(raw, message_rules())


def repeats_by_day(raw: DataFrame, table_name: str) -> DataFrame:
    """Per day: stored rows, distinct rows (all columns, nulls equal) and repeats."""
    daily = _copies(raw.where(F.col("time").isNotNull())).groupBy(day_of("time").alias("event_date")).agg(
        F.sum("_n").alias("stored_rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return daily.select(
        F.lit(table_name).alias("table_name"),
        "event_date",
        "stored_rows",
        "distinct_rows",
        (F.col("stored_rows") - F.col("distinct_rows")).alias("repeated_rows"),
    )


def event_repeats_daily(feed_raw: DataFrame, messages_raw: DataFrame) -> DataFrame:
    """Exact repeats per day in both event tables."""
    return repeats_by_day(feed_raw, "feed_actions").unionByName(
        repeats_by_day(messages_raw, "message_actions")
    )
