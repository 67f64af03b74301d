"""Messenger KPIs: messages, senders, receivers and sender-receiver pairs per day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsecube.functions.dates import day_of
from pulsecube.functions.numeric import safe_ratio


def message_kpi_from_pairs(pairs: DataFrame) -> DataFrame:
    """Daily messenger KPIs from per (day, sender, receiver) message counts ``n``.

    Every distinct count is over keys that are already unique per day and
    pair, so the distinct aggregation stays small.
    """
    daily = pairs.groupBy("event_date").agg(
        F.sum("n").alias("messages"),
        F.count_distinct("user_id").alias("senders"),
        F.count_distinct("reciever_id").alias("receivers"),
        F.count("reciever_id").alias("pairs"),
    )
    return daily.withColumn("messages_per_sender", safe_ratio("messages", "senders"))


def message_pairs(messages: DataFrame) -> DataFrame:
    """Messages per (day, sender, receiver); a null receiver is its own pair."""
    return messages.groupBy(day_of("time").alias("event_date"), "user_id", "reciever_id").agg(
        F.count(F.lit(1)).alias("n")
    )


def message_kpi_daily(messages: DataFrame) -> DataFrame:
    """Messages, distinct senders, receivers and pairs, and messages per sender, per day.

    The table is first reduced to one row per day and pair (partial
    aggregation on the map side), and the three distinct counts run over
    those rows.
    """
    return message_kpi_from_pairs(message_pairs(messages))


def approx_message_reach_daily(messages: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact messages with approximate distinct senders and receivers per day."""
    return messages.groupBy(day_of("time").alias("event_date")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.approx_count_distinct("user_id", rsd).cast("double").alias("senders_estimate"),
        F.approx_count_distinct("reciever_id", rsd).cast("double").alias("receivers_estimate"),
    )


def message_replies_daily(messages: DataFrame, answers: DataFrame) -> DataFrame:
    """Per day: pairs of users with a message between them, those who wrote both ways, and their share.

    Messages without a receiver and to oneself do not count.
    """
    columns = [day_of("time").alias("event_date"), "user_id", "reciever_id"]
    sent = messages.select(*columns).unionByName(answers.select(*columns))
    pairs = sent.where("user_id <> reciever_id").groupBy(
        "event_date", F.least("user_id", "reciever_id").alias("a"), F.greatest("user_id", "reciever_id").alias("b")
    ).agg((F.min("user_id") != F.max("user_id")).alias("replied"))
    return pairs.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("pairs"), F.count_if("replied").alias("replied_pairs")
    ).withColumn("reply_share", F.col("replied_pairs") / F.col("pairs"))
