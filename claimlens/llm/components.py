"""Connected components of a graph held as a table of links, by joins and aggregates only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.llm.scratch import Scratch


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """(node, component) for every node of a link: the smallest node that its links reach.

    `links` has two columns of one orderable type. Each round first points all
    larger neighbours of a node at the smallest node it knows, then all smaller
    ones, until every node points straight at its component. The number of
    rounds grows with the logarithm of the longest chain. Minima are partial
    aggregates and joins are plain, so a node with very many links is not
    gathered in one task. Links with a null end are no links.
    """
    a, b = links.columns
    edges = scratch.save(
        links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct()
    )
    unfinished = True
    while unfinished:
        both = edges.union(edges.select("low", "high")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
        large = both.where("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("least").alias("low"))
        large = scratch.save(large.distinct())
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(least, "high").select(F.col("low").alias("high"), F.col("least").alias("low"))
        new = scratch.save(small.where("high != low").union(least).distinct())
        scratch.drop(large)
        scratch.drop(edges)
        edges = new
        # A node with two links, or linked to a node that is linked onward, needs another round.
        split = edges.groupBy("high").count().where("count > 1").select("high")
        onward = edges.join(edges.select(F.col("high").alias("low")), "low", "left_semi").select("high")
        unfinished = not split.union(onward).isEmpty()
    roots = edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(roots)
