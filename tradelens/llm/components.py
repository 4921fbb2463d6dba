"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelens.llm.storage import stored


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``(node, root)`` for each node of ``links (a, b)`` but the roots themselves.

    ``root`` is the smallest node reachable. First, every node with links to
    several smaller nodes keeps the one to the smallest and passes the others
    on to their ends, until each node has a single smaller neighbour. Then the
    nodes follow these neighbours, twice as far on each pass.

    A node may be the larger end of as many links as fit into one task, and
    the smaller end of any number. Null ends and links of a node to itself are
    ignored.
    """
    a, b = F.col("a"), F.col("b")
    links = links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()
    lowest = F.min("b").over(Window.partitionBy("a"))
    while True:
        kept = links.withColumn("low", lowest).select(
            F.when(b == F.col("low"), a).otherwise(b).alias("a"), F.col("low").alias("b"), (b != F.col("low")).alias("moved")
        )
        links = stored(kept.groupBy("a", "b").agg(F.max("moved").alias("moved")), "links")
        if links.where("moved").isEmpty():
            break
        links = links.drop("moved")
    while True:
        ahead = links.select(a.alias("b"), b.alias("next"))
        further = links.select("a", "b").join(ahead, "b", "left")
        links = stored(
            further.select("a", F.coalesce("next", "b").alias("b"), F.col("next").isNotNull().alias("moved")), "links"
        )
        if links.where("moved").isEmpty():
            return links.select(a.alias("node"), b.alias("root"))
