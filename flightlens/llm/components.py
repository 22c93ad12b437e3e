"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.llm.staging import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node of ``edges`` (a, b) that has an edge to another node.

    component is the smallest node of the component. Each pass links every
    node to the smallest one within reach, first among all its neighbours and
    then among the smaller ones, until each component is a star. A hub's
    smallest neighbour is found task by task and written before it meets the
    hub's edges again, so that Spark can deal these to many tasks. Edges with a
    null and loops are left out.
    """
    high, low = F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    links = staged(edges.where("a <> b").select(high, low).distinct(), "edges")
    while True:
        both = links.union(links.select("low", "high")).toDF("node", "next")
        least = staged(both.groupBy(F.col("node").alias("at")).agg(F.least(F.min("node"), F.min("next")).alias("least")), "least")
        large = staged(both.where("next > node").join(least, F.col("node") == F.col("at")).select(F.col("next").alias("high"), F.col("least").alias("low")).distinct(), "large")
        least = staged(large.groupBy(F.col("high").alias("at")).agg(F.min("low").alias("least")), "least")
        near = large.join(least, F.col("high") == F.col("at"))
        small = near.select("high", F.col("least").alias("low")).union(near.where("low > least").select("low", "least")).distinct()
        links = staged(small, "edges")
        tops = links.groupBy("high").agg(F.count("*").alias("n"))
        hanging = links.join(tops.select(F.col("high").alias("low")), "low", "left_semi")
        if tops.where("n > 1").isEmpty() and hanging.isEmpty():
            break
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(links.select("low", "low").distinct())
