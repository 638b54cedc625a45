"""Connected components of a graph whose links are rows of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skupulse.llm.tables import stored


def _both_ways(links: DataFrame) -> DataFrame:
    return links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _towards_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours to its smallest one."""
    near = _both_ways(links)
    least = near.groupBy("a").agg(F.min("b").alias("least")).select(
        F.col("a").alias("node"), F.least("a", "least").alias("least"))
    joined = near.join(stored(least, "least"), F.col("a") == F.col("node"))
    if larger:
        out = joined.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        out = joined.where(F.col("b") < F.col("a")).select(
            F.explode(F.array(F.struct("b", "least"), F.struct(F.col("a").alias("b"), "least"))).alias("x")
        ).select(F.col("x.b").alias("a"), F.col("x.least").alias("b"))
    return out.where(F.col("a") != F.col("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """node and root (the smallest node of its component) for every node of
    ``links`` (a, b) that is not a root itself.

    Neighbours are moved to ever smaller nodes until only stars are left,
    which takes about as many steps as the logarithm of the longest path.
    Each step is a table, and only counts reach the driver.
    """
    links = stored(links.where(F.col("a") != F.col("b")).distinct(), "links")

    def state(table: DataFrame):
        return table.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(
            F.xxhash64("b", "a").cast("decimal(38,0)"))).first()

    before = None
    while (now := state(links)) != before and now[0]:
        before = now
        links = stored(_towards_smallest(links, larger=True), "links")
        links = stored(_towards_smallest(links, larger=False), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
