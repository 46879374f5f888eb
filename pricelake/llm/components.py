"""Connected components of links between documents, as joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.llm.common import stored


def connected(links: DataFrame) -> DataFrame:
    """The component of each linked id: columns id and component, its smallest id.

    ``links`` has the long columns a and b. Each step turns the links of every
    id towards the smallest id it knows, first those to larger ids, then those
    to smaller ones, until every component is a star around its smallest id.
    The number of steps grows with the logarithm of a component's length.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a != b").distinct(), "components")
    before = None
    while (now := edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != before:
        before = now
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        edges = (both.join(least, "a").where("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).where("a != b").distinct())
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        turned = edges.join(least, "a")
        edges = stored(turned.select("a", F.col("least").alias("b"))
                       .union(turned.select(F.col("b").alias("a"), F.col("least").alias("b")))
                       .where("a != b").distinct(), "components")
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        edges.select("b", "b")).distinct()
