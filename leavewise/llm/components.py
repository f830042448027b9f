"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leavewise.llm.tables import stored


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node that it is connected to) for
    each linked node except the roots. ``links`` has the integer columns ``a``
    and ``b``.

    Every round joins each node's larger neighbours, then its smaller ones, to
    the smallest neighbour, which keeps components whole and turns them into
    stars within a number of rounds that grows with the logarithm of their
    size. Each round is stored, so a lost executor never reaches back further."""
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links, before = stored(links.distinct(), "links"), None
    while True:
        seen = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if seen == before or not seen[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = seen
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = stored(both.groupBy("a").agg(F.min("b").alias("low")), "lowest-neighbours")
        lowest = lowest.withColumn("low", F.least("a", "low"))
        links = stored(both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct(),
                       "links")
        lowest = stored(links.groupBy("a").agg(F.min("b").alias("low")), "lowest-neighbours")
        moved = links.join(lowest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = stored(moved.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct(), "links")
