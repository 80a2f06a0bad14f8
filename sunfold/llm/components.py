"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .stored import store


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node of ``links(a, b)`` but the smallest.

    Each round hangs larger neighbours, then smaller ones, onto the smallest
    neighbour of their node, so paths shrink until every node points at its
    component's smallest. Rounds grow with the logarithm of the longest path;
    each is written to the shared folder. Only a count and a checksum reach the
    driver. Nulls, repeated links and links of a node to itself are ignored.
    """
    links = store(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    # a node's other neighbours are tied to its smallest one: as connected, and far fewer links in a dense group
    lowest = links.groupBy("a").agg(F.min("b").alias("low"))
    links = store(
        links.join(lowest, "a").select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("low").alias("b"))
        .distinct(),
        "links",
    )
    state = None
    while True:
        signature = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if signature == state or signature[0] == 0:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = signature
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        hung = (
            both.filter("b > a").join(lowest, "a")
            .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        )
        lowest = hung.groupBy("a").agg(F.min("b").alias("low"))
        links = store(
            hung.join(lowest, "a").filter("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .unionByName(lowest.select("a", F.col("low").alias("b"))).distinct(),
            "links",
        )
