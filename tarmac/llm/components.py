"""Connected components of a graph given as a table of links, by alternating star contraction.

Each round points every node at the smallest neighbour it knows, first among its
larger neighbours, then among its smaller ones, until every component is a star around
its smallest node.  The number of rounds grows with the logarithm of the longest chain.
Rounds are written to the shared folder; only counts reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.common import stored


def _lowest(links: DataFrame) -> DataFrame:
    return links.groupBy("u").agg(F.min("v").alias("low"))


def _round(links: DataFrame) -> DataFrame:
    """links: (u, v) with u > v.  Both halves keep the components and never add a link."""
    both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    lows = _lowest(both).select("u", F.least("u", "low").alias("low"))
    far = both.join(lows, "u").filter("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
    far = stored(far, "components")
    near = far.join(_lowest(far), "u")
    return (
        near.select(F.col("v").alias("u"), F.col("low").alias("v")).filter("u > v")
        .union(near.select("u", F.col("low").alias("v")))
        .distinct()
    )


def smallest_reachable(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the (u, v) links: root is the smallest node of its component.

    Links from a node to itself and links with a null end are ignored.
    """
    links = links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"), (F.col("u") != F.col("v")).alias("real"))
    links = stored(links.filter("real").select("u", "v").distinct(), "components")
    state = None
    while True:
        row = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if tuple(row) == state:
            break
        state = tuple(row)
        links = stored(_round(links), "components")
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("root")).union(roots)
