"""Connected components of a link table, without gathering a component anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.storage import stored


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of each node to the smallest node around it."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return (both.join(least, "a").where("b > a")
            .select(F.col("b").alias("a"), F.col("least").alias("b")))


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    return (links.join(least, "a").where("b != least").select(F.col("b").alias("a"),
                                                              F.col("least").alias("b"))
            .unionByName(least.select("a", F.col("least").alias("b"))).distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each node reaches, as columns ``node`` and ``root``.

    ``links`` has the integer columns ``a`` and ``b``; direction, repeats, self-links and
    rows with a NULL do not matter.  Nodes without a link to another node do not appear.
    Each step replaces links by links to smaller nodes until every component is a star
    around its smallest node, which takes about as many steps as the logarithm of the
    longest chain.  All steps are aggregations and joins, and none makes more links.
    """
    links = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"),
                                                F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        summary = links.agg(F.count("*"), F.sum(F.hash("a", "b").cast("bigint"))).first()
        if summary == state or not summary[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        state = summary
        links = stored(_small_star(_large_star(links)), "links")
