"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..plans.checkpoints import cut_lineage


def _settled(links: DataFrame) -> bool:
    """Whether every node has one link, to a node that has none itself."""
    ends = links.select(F.col("node").alias("at"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        links.select("component", F.lit(0), F.lit(1)))
    return ends.groupBy("at").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: ``node``, ``component``.

    ``links`` has two columns of one type; links with null or to the node itself
    are ignored. Each step links the larger neighbours of every node to its
    smallest neighbour, and then its smaller neighbours, until components are
    stars. Neighbours are never held together, and the steps grow with the
    logarithm of the number of nodes.
    """
    a, b = links.columns
    links = cut_lineage(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component"))
                        .where((F.col(a) != F.col(b))).distinct())
    while not _settled(links):
        both = links.union(links.select("component", "node")).toDF("at", "next")
        least = both.groupBy("at").agg(F.least(F.min("next"), F.col("at")).alias("component"))
        large = both.where("next > at").join(least, "at").select(F.col("next").alias("node"), "component").distinct()
        least = large.groupBy("node").agg(F.min("component").alias("least"))
        small = large.join(least, "node").select(F.col("component").alias("node"), F.col("least").alias("component"))
        links = cut_lineage(small.where("node > component").union(least).distinct())
    return links.union(links.select("component", "component").distinct())
