"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import stored


def connected(edges: DataFrame) -> DataFrame:
    """The smallest node that each node is linked with: columns ``node`` and ``root``.

    ``edges`` has two columns of numbers. Each pass first points a node's larger
    neighbours, then its smaller ones, to the smallest node among them, which
    shortens every path by a factor; the edges never outnumber the given ones by
    more than the nodes. Ends when all nodes point to their roots.
    """
    a, b = edges.columns
    links = stored(edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "links")
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        larger = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        larger = stored(larger.distinct(), "links")
        lowest = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(lowest, "u").select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
        links = stored(smaller.where("u != v").distinct(), "links")
        # A node that points to another one may stand in no other link.
        ends = links.select(F.explode(F.array(F.struct(F.col("u").alias("node"), F.lit(1).alias("up")), F.struct(F.col("v").alias("node"), F.lit(0).alias("up")))).alias("end"))
        if ends.groupBy("end.node").agg(F.max("end.up").alias("up"), F.count(F.lit(1)).alias("links")).where("up = 1 and links > 1").isEmpty():
            roots = links.select(F.col("v").alias("u")).distinct()
            return links.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(roots.select(F.col("u").alias("node"), F.col("u").alias("root")))
