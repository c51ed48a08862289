"""Groups of rows that are joined by chains of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelake.session import fresh_dir


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the cluster's shared folder and read back.

    Later steps read the stored rows, so a lost executor costs no
    recomputation of what came before.
    """
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(links: DataFrame) -> DataFrame:
    """Connected components of an undirected graph, as (node, component).

    ``links`` has two columns of one type that can be ordered. The result has
    every node with a link to another node, and the smallest node it can reach.
    Alternates the large-star and small-star steps, which keep the number of
    links from growing and need a number of rounds that is logarithmic in the
    component size. Every step is stored, so that joins on a node with very many
    links can be split.
    """
    a, b = (F.col(c) for c in links.columns)
    links = saved(links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("parent")).distinct(), "links")
    while True:
        both = links.union(links.select(F.col("parent").alias("node"), F.col("node").alias("parent")))
        seen = saved(
            both.groupBy("node").agg(F.min("parent").alias("low"), F.count(F.when(F.col("parent") < F.col("node"), 1)).alias("below"), F.max("parent").alias("high")),
            "lowest-neighbours")
        unsettled = (F.col("below") > 1) | ((F.col("below") == 1) & (F.col("high") > F.col("node")))
        if seen.where(unsettled).isEmpty():
            return links.select("node", F.col("parent").alias("component")).union(links.select("parent", "parent").distinct())
        lowest = seen.select("node", F.least("low", "node").alias("low"))
        links = saved(both.where("parent > node").join(lowest, "node").select(F.col("parent").alias("node"), F.col("low").alias("parent")).distinct(), "large-star")
        lowest = saved(links.groupBy("node").agg(F.min("parent").alias("low")), "lowest-parents")
        links = saved(
            links.join(lowest, "node").where("parent != low").select(F.col("parent").alias("node"), F.col("low").alias("parent"))
            .union(lowest.select("node", "low")).distinct(), "small-star")
