"""Queries that say who sent a flood, and which floods belong together."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracelake.catalog import GAP_NS, MAX_PACKETS
from tracelake.functions.net import dotted_quad
from tracelake.operators.campaigns import campaigns
from tracelake.operators.ordered import burst_count, run_start, running_bursts
from tracelake.session import fresh_dir
from tracelake.sinks.files import read_back, write_table
from tracelake.sources.captures import boot_times, read_table

EPISODE = ("host", "run_pos")


def _counted(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct packet with its sender, burst count and run."""
    rows = running_bursts(read_table(spark, root, "ip_packets"), ("host",), {"g": GAP_NS})
    return rows.select("host", "seq", "ts_ns", "saddr_raw", burst_count("g").alias("n"),
                       run_start("g").alias("run_pos"))


def _first_alert() -> Column:
    """The count rises by one per packet, so a run's first alert is the one just above the threshold."""
    return F.max(F.when(F.col("n") == MAX_PACKETS + 1, F.col("seq"))).alias("first_alert_seq")


def _senders(spark: SparkSession, root: str) -> DataFrame:
    """Packets per run and sender, stored once as both queries below use it twice."""
    path = f"{fresh_dir(spark, 'run_senders')}/senders"
    write_table(_counted(spark, root).groupBy(*EPISODE, "saddr_raw").agg(
        F.count(F.lit(1)).alias("n_packets"), _first_alert()), path)
    return read_back(spark, path)


def _flooded(senders: DataFrame) -> DataFrame:
    """One row per episode: its first alert, packets and number of senders."""
    return senders.groupBy(*EPISODE).agg(
        F.max("first_alert_seq").alias("first_alert_seq"), F.sum("n_packets").alias("run_packets"),
        F.count(F.lit(1)).alias("n_senders")).filter("first_alert_seq is not null")


def flood_attribution_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Who sent each flood: one row per episode and sender.

    Many senders mean a distributed attack, a single one often just a large
    download. Writes the table to ``<out_dir>/senders`` and returns it read
    back. Packets without a sender address count as one sender.
    """
    out_dir = out_dir or fresh_dir(spark, "flood_attribution")
    senders = _senders(spark, root)
    found = senders.drop("first_alert_seq").join(_flooded(senders), [*EPISODE]).select(
        "host", "first_alert_seq", dotted_quad(F.col("saddr_raw")).alias("saddr"),
        "n_packets", "run_packets", "n_senders")
    write_table(found, f"{out_dir}/senders")
    return read_back(spark, f"{out_dir}/senders")


def flood_sender_blocklist(spark: SparkSession, root: str) -> DataFrame:
    """Every address that took part in a flood, with its ordinary traffic beside it."""
    senders = _senders(spark, root)
    floods = _flooded(senders).select(*EPISODE, F.lit(1).alias("flood"))
    n = F.col("n_packets")
    per_host = senders.filter("saddr_raw is not null").join(floods, [*EPISODE], "left").groupBy("saddr_raw", "host").agg(
        F.count("flood").alias("episodes"), F.sum(n).alias("packets"),
        F.sum(F.when(F.col("flood") == 1, n).otherwise(0)).alias("in_floods"))
    return per_host.groupBy("saddr_raw").agg(
        F.count(F.when(F.col("episodes") > 0, 1)).alias("n_hosts"), F.sum("episodes").alias("n_episodes"),
        F.sum("in_floods").alias("n_flood_packets"), F.sum(F.col("packets") - F.col("in_floods")).alias("n_other_packets")
    ).filter("n_episodes > 0").select(
        dotted_quad(F.col("saddr_raw")).alias("saddr"), "n_hosts", "n_episodes", "n_flood_packets", "n_other_packets")


def flood_campaigns_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Floods grouped by shared senders, to recognise attackers who return or hit several hosts.

    Floods whose senders overlap by a tenth belong together, also through
    others. Writes ``<out_dir>/campaigns``, one row per episode with its
    campaign, which is named after the smallest one in it, and
    ``<out_dir>/campaign_senders``, each campaign's senders with their packets.
    Returns the first, read back.
    """
    out_dir = out_dir or fresh_dir(spark, "flood_campaigns")
    senders = _senders(spark, root)
    episode = F.struct("host", "first_alert_seq").alias("episode")
    write_table(senders.drop("first_alert_seq").join(_flooded(senders), [*EPISODE]).select(
        episode, F.col("saddr_raw").alias("sender"), "n_packets", F.col("run_packets").alias("total")), f"{out_dir}/episode_senders")
    shares = read_back(spark, f"{out_dir}/episode_senders")
    joined = shares.join(campaigns(shares), F.col("episode") == F.col("node"), "left").select(
        "episode", F.coalesce("component", "episode").alias("campaign"), "sender", "n_packets")
    name = (F.col("campaign.host").alias("campaign_host"), F.col("campaign.first_alert_seq").alias("campaign_seq"))
    write_table(joined.filter("sender is not null").groupBy("campaign", "sender").agg(F.sum("n_packets").alias("n_packets")).select(
        *name, dotted_quad(F.col("sender")).alias("saddr"), "n_packets"), f"{out_dir}/campaign_senders")

    n_senders = read_back(spark, f"{out_dir}/campaign_senders").groupBy("campaign_host", "campaign_seq").agg(F.count("*").alias("n_senders"))
    episodes = joined.select("episode", "campaign").distinct()
    sizes = episodes.groupBy("campaign").agg(F.count("*").alias("n_episodes"), F.countDistinct("episode.host").alias("n_hosts"))
    write_table(episodes.join(sizes, "campaign").select("episode.*", *name, "n_episodes", "n_hosts").join(
        n_senders, ["campaign_host", "campaign_seq"], "left").select(
        "host", "first_alert_seq", "campaign_host", "campaign_seq", "n_episodes", "n_hosts",
        F.coalesce("n_senders", F.lit(0).cast("long")).alias("n_senders")), f"{out_dir}/campaigns")
    return read_back(spark, f"{out_dir}/campaigns")


def _up_to_here(rows: DataFrame, column: str, total: Callable, combine: Callable[[Column, Column], Column]) -> DataFrame:
    """``column`` replaced by its total over all rows up to each one, in time order.

    Rows are ordered within a minute, which starts from the total of the minutes before it.
    """
    within = Window.partitionBy("minute").orderBy("at", "is_end", "host").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    before = rows.groupBy("minute").agg(total(column).alias("whole")).select(
        "minute", total("whole").over(earlier).alias("before"))
    return rows.join(before, "minute").withColumn(
        column, combine(total(column).over(within), F.col("before"))).drop("before")


def overlapping_episodes(episodes: DataFrame) -> DataFrame:
    """Episodes (host, first_alert_seq, start_unix_ns, end_unix_ns) that overlap one of another host.

    No pairs are formed. Episodes of one host never overlap, so an episode
    overlaps all that start by its end, less those that end before its start
    and itself. One that starts while no other lasts begins an incident.
    """
    side = F.explode(F.array(*(F.struct(F.col(c).alias("at"), F.lit(k).alias("is_end"))
                               for k, c in enumerate(("start_unix_ns", "end_unix_ns")))))
    rows = episodes.select("*", side.alias("side")).select(
        *episodes.columns, "side.*", F.expr("side.at div 60000000000").alias("minute"),
        (1 - F.col("side.is_end")).alias("starts"), F.col("side.is_end").alias("ends"))
    for column in ("starts", "ends"):
        rows = _up_to_here(rows, column, F.sum, lambda here, before: here + F.coalesce(before, F.lit(0)))
    alone = (F.col("is_end") == 0) & (F.col("starts") - 1 == F.col("ends"))
    rows = _up_to_here(rows.withColumn("incident", F.when(alone, F.col("at"))), "incident", F.max, F.greatest)
    at_start, at_end = F.col("is_end") == 0, F.col("is_end") == 1
    return rows.groupBy(*episodes.columns).agg(
        (F.max(F.when(at_end, F.col("starts"))) - F.max(F.when(at_start, F.col("ends"))) - 1).alias("n_overlapping"),
        F.max(F.when(at_start, F.col("incident"))).alias("incident_start_unix_ns")).filter("n_overlapping > 0")


def flood_episode_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Floods that hit several hosts at the same moment, and the incident each belongs to."""
    runs = _counted(spark, root).groupBy(*EPISODE).agg(
        F.min("ts_ns").alias("first"), F.max("ts_ns").alias("last"), _first_alert())
    episodes = runs.filter("first_alert_seq is not null").join(boot_times(spark, root), "host").select(
        "host", "first_alert_seq", (F.col("first") + F.col("boot_unix_ns")).alias("start_unix_ns"),
        (F.col("last") + F.col("boot_unix_ns")).alias("end_unix_ns"))
    path = f"{fresh_dir(spark, 'episodes')}/episodes"
    write_table(episodes, path)
    return overlapping_episodes(read_back(spark, path))
