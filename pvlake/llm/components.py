"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pvlake.llm.tables import stored


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = links.union(links.select("root", "node")).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    return (both.join(least.withColumn("root", F.least("node", "least")), "node")
            .filter("other > node").select(F.col("other").alias("node"), "root").distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("node").agg(F.min("root").alias("least"))
    moved = links.join(least, "node").filter("root > least").select(F.col("root").alias("node"), F.col("least").alias("root"))
    return moved.union(least.select("node", "least")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Components of the graph whose links are the rows of ``links`` (its first two columns).

    Alternates two steps that hang nodes under ever smaller neighbours until
    every component is a star around its smallest node, which takes a number of
    rounds logarithmic in the size of the graph.  Both steps are aggregations and
    joins on nodes; no component is gathered in one place.

    Returns ``node, root`` for every linked node but the roots themselves.  Links
    from a node to itself, repeated links and null ends have no effect.
    """
    a, b = links.columns[:2]
    links = (links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
             .filter(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("node") > F.col("root"))).distinct())
    state = None
    while True:
        links = stored(_small_star(_large_star(links)), "components")
        found = links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()
        if found == state:
            return links
        state = found
