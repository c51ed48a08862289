"""Floods that share enough of their senders belong to one campaign.

The overlap of two episodes is the smaller of each common sender's two shares
of their packets, added up. Only the groups are wanted, so most pairs need no
comparison: a sender with a large share links all its episodes at once, and
other episodes are first compared with one episode per sender. What is still
apart then is compared in pairs, found by each episode's rarer senders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracelake.operators.links import components, saved


def _exact(count: str) -> Column:
    """Wide enough for products of two packet counts."""
    return F.col(count).cast("decimal(19,0)")


def _linked(candidates: DataFrame, shares: DataFrame, one_in: int) -> DataFrame:
    """The candidates (a, b) whose overlap is at least one in ``one_in``, in whole numbers, so nothing is rounded."""
    a, b = (shares.select(F.col("episode").alias(s), "sender", F.col("n_packets").alias(f"n_{s}"), F.col("total").alias(f"total_{s}")) for s in "ab")
    smaller = F.least(_exact("n_a") * _exact("total_b"), _exact("n_b") * _exact("total_a"))
    return (candidates.join(a, "a").join(b, ["b", "sender"]).groupBy("a", "b", "total_a", "total_b").agg(F.sum(smaller).alias("overlap"))
            .where(F.col("overlap") * one_in >= _exact("total_a") * _exact("total_b")).select("a", "b"))


def campaigns(shares: DataFrame, one_in: int = 10) -> DataFrame:
    """(node, component): episodes with a link to others, and the smallest episode of their campaign.

    ``shares`` has one row per episode and sender: episode (any type that can be
    ordered), sender, n_packets and total, the packets of the whole episode.
    Two episodes link when their overlap is at least one in ``one_in``. Rows
    without a sender link nothing.
    """
    shares = shares.where("sender is not null")
    large = F.col("n_packets") * one_in >= F.col("total")
    firsts = shares.groupBy("sender").agg(F.min("episode").alias("first"), F.min(F.when(large, F.col("episode"))).alias("first_large"), F.count("*").alias("n_episodes"))
    rows = saved(shares.join(firsts.where("n_episodes > 1"), "sender"), "shared-senders")
    by_one = rows.where(large).select(F.col("episode").alias("a"), F.col("first_large").alias("b"))
    by_first = _linked(rows.where("episode != first").select(F.col("episode").alias("a"), F.col("first").alias("b")).distinct(), rows, one_in)
    links = saved(by_one.union(by_first), "campaign-links")

    # An episode's commonest senders, as long as they stay below the needed overlap together, cannot link it alone.
    commonest = Window.partitionBy("episode").orderBy(F.desc("n_episodes"), "sender").rowsBetween(Window.unboundedPreceding, 0)
    rare = rows.withColumn("so_far", F.sum("n_packets").over(commonest)).where(F.col("so_far") * one_in >= F.col("total"))
    found = components(links)
    placed = rare.join(found, F.col("episode") == F.col("node"), "left").select("sender", "episode", F.coalesce("component", "episode").alias("group"))
    apart = placed.groupBy("sender").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low != high").select("sender")
    placed = saved(placed.join(apart, "sender"), "campaigns-apart")
    a, b = (placed.select("sender", F.col("episode").alias(s), F.col("group").alias(f"group_{s}")) for s in "ab")
    pairs = a.join(b, "sender").where("group_a < group_b").select("a", "b").distinct()
    return components(links.union(_linked(pairs, rows, one_in)))
