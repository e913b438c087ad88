"""Connected components of a graph given as links between integer nodes.

The links are rewired until every node points at the smallest node of its
component. Each round has two halves: a node's larger neighbours, then its
smaller ones, are attached to the smallest node it knows. This keeps the
components and shortens paths so fast that a chain of n links takes about
log(n) rounds. Finished components take no part in later rounds. Every half
ends in a table in the shared checkpoint folder. That cuts the lineage, gives
Spark true sizes to plan with, and makes the next join exchange both sides, so
that a hub that very many links share is split over tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caresift.session import stored


def _crossings(links: DataFrame) -> DataFrame:
    """Nodes that point at several others, or that point at one and are pointed at."""
    ends = links.select("node", F.lit(1).alias("points"), F.lit(0).alias("target")).unionByName(
        links.select(F.col("other").alias("node"), F.lit(0).alias("points"), F.lit(1).alias("target")))
    return stored(ends.groupBy("node").agg(F.sum("points").alias("points"), F.max("target").alias("target"))
                  .filter("points + target > 1").select("node"))


def _attach(neighbours: DataFrame, larger_only: bool) -> DataFrame:
    """Attach each node's neighbours to the smallest node it knows, itself included."""
    lowest = stored(neighbours.groupBy("node").agg(F.min("other").alias("_lowest"))
                    .select("node", F.least("node", "_lowest").alias("_lowest")))
    joined = neighbours.join(lowest, "node")
    if larger_only:
        joined = joined.filter(F.col("other") > F.col("node"))
        rewired = joined.select(F.col("other").alias("node"), F.col("_lowest").alias("other"))
    else:
        rewired = (joined.select(F.col("other").alias("node"), F.col("_lowest").alias("other"))
                   .unionByName(lowest.select("node", F.col("_lowest").alias("other"))))
    return stored(rewired.filter(F.col("node") != F.col("other")).distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component): the smallest node reachable, for every node that has a link to another.

    ``links`` has two integer columns. Rows with a null end and links of a node
    to itself say nothing and are ignored; repeated links count once.
    """
    a, b = (F.col(c) for c in links.columns[:2])
    current = stored(links.filter(a.isNotNull() & b.isNotNull() & (a != b))
                     .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).distinct())
    finished = []
    while not (crossings := _crossings(current)).isEmpty():
        # A node with no crossing at it or at those that point at it has its whole component around it.
        open_ends = stored(current.join(crossings, "node", "left_semi").select("other")
                           .unionByName(crossings.select(F.col("node").alias("other"))).distinct())
        finished.append(current.join(open_ends, "other", "left_anti").select("node", "other"))
        current = stored(current.join(open_ends, "other", "left_semi").select("node", "other"))
        both = current.unionByName(current.select(F.col("other").alias("node"), F.col("node").alias("other")))
        current = _attach(_attach(both, larger_only=True), larger_only=False)
    if finished:
        current = stored(reduce(DataFrame.unionByName, finished, current))
    return current.select("node", F.col("other").alias("component"))
