"""Groups of users who write mostly among themselves, found by label propagation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsecube.sources.workspace import run_folder, saved


def message_links(messages: DataFrame, answers: DataFrame) -> DataFrame:
    """user_id, neighbour and strength: the messages between two users either way, once from each end.

    Messages without a receiver and to oneself link nobody.
    """
    ends = ["user_id", "reciever_id"]
    sent = messages.select(*ends).unionByName(answers.select(*ends)).where("user_id <> reciever_id")
    pairs = sent.groupBy(F.least(*ends).alias("a"), F.greatest(*ends).alias("b")).agg(F.count(F.lit(1)).alias("strength"))
    return pairs.select(F.inline(F.array(
        F.struct(F.col("a").alias("user_id"), F.col("b").alias("neighbour"), "strength"),
        F.struct(F.col("b").alias("user_id"), F.col("a").alias("neighbour"), "strength"),
    )))


def _after_round(links: DataFrame, groups: DataFrame) -> DataFrame:
    """``groups`` after every user has moved to the group that pulls most, judged by the groups before."""
    neighbours = groups.select(F.col("user_id").alias("neighbour"), "group_id")
    pulls = links.join(neighbours, "neighbour").select(
        "user_id", "group_id", "strength", F.lit(None).cast("long").alias("strongest")
    ).unionByName(groups.select("user_id", "group_id", F.col("strongest").alias("strength"), "strongest"))
    pulls = pulls.groupBy("user_id", "group_id").agg(
        F.sum("strength").alias("pull"), F.max("strongest").alias("strongest"))
    # Only the row of the present group carries ``strongest``.
    present = F.max(F.when(F.col("strongest").isNotNull(), F.col("group_id")))
    best = F.min(F.struct((-F.col("pull")).alias("pull"), "group_id"))["group_id"]
    return pulls.groupBy("user_id").agg(
        best.alias("group_id"), F.max("strongest").alias("strongest"), (best != present).alias("moved"))


def message_communities(messages: DataFrame, answers: DataFrame, most_rounds: int = 30) -> DataFrame:
    """The group of every user with a link, and how many members it has.

    Users start in groups of their own. In each round all of them move at
    once to the group with the greatest summed strength of links to its
    members, the smallest name on ties. The present group counts as if it
    held one more link as strong as the user's strongest, which keeps two
    users from swapping groups for ever. It ends when nobody moves or after
    ``most_rounds`` rounds. The result depends neither on the order nor on
    the partitioning of the rows.

    Links and the groups of each round are written to the shared folder, so a
    lost executor repeats part of one round at most and plans do not grow. A
    round sums links per user and group before the shuffle; the join of a
    user with very many neighbours is split at run time by Spark's adaptive
    execution.
    """
    folder = run_folder(messages.sparkSession, "message_communities")
    links = saved(message_links(messages, answers), f"{folder}/links")
    groups = links.groupBy("user_id").agg(F.max("strength").alias("strongest")).select(
        "user_id", F.col("user_id").alias("group_id"), "strongest")
    groups = saved(groups, f"{folder}/round-0")
    for number in range(1, most_rounds + 1):
        groups = saved(_after_round(links, groups), f"{folder}/round-{number}")
        if groups.where("moved").isEmpty():
            break
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "group_id").select("user_id", "group_id", "group_size")
