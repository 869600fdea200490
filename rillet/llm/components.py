"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.tables import keep


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); a component is named by its smallest node.

    Each round links every node's larger neighbours to its smallest neighbour, then its
    smaller ones.  Trees of links get flatter until each is a star around its smallest
    node, in a number of rounds that grows with the logarithm of the graph.  A node's
    smallest neighbour is a partial aggregate, so nodes with very many edges don't gather
    them in one task.  Every round is written out, and only a count and a checksum reach
    the driver.  Null nodes, loops and repeated edges add nothing.
    """
    larger, smaller = F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")
    links = keep(edges.where("a <> b").select(larger, smaller).distinct(), "links")
    state = None
    while state != (state := links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()):
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("low")).withColumn("low", F.least("low", "u"))
        up = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        lowest = up.groupBy("u").agg(F.min("v").alias("low"))
        down = up.join(lowest, "u").where("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        links = keep(down.unionByName(lowest.select("u", F.col("low").alias("v"))).distinct(), "links")
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
