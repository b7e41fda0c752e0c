"""Connected components of a link table, by repeatedly hanging nodes under smaller neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apmlake.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links(a, b)``; component is the smallest node reachable.

    Links are undirected; repeated links, self-links and nulls change nothing.
    Each round hangs every neighbour of a node under its smallest one, first upwards
    and then downwards, until the links form stars. The number of rounds grows with
    the logarithm of the number of nodes. A node with many links is never gathered in one
    task: its smallest neighbour comes from a partial aggregate and an equi-join.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = _fingerprint(links)
    while True:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        links = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        links = stored(links, "links")
        smallest = links.groupBy("a").agg(F.min("b").alias("low"))
        down = links.join(smallest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = stored(down.unionAll(smallest.select("a", F.col("low").alias("b"))).distinct(), "links")
        before, state = state, _fingerprint(links)
        if state == before:
            break
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionAll(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def _fingerprint(links: DataFrame) -> tuple:
    """Number and order-free checksum of the links, to tell whether a round changed any."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
