"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from cardaudit.llm.storage import stored


def _lowest_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("u").agg(F.min("v").alias("low"))


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``(node, component)`` for every node that is not the smallest of its component.

    ``component`` is the component's smallest node. Each round hangs the neighbours of every node
    below the smallest of them, first the larger neighbours and then the smaller ones, which
    halves distances until every component is a star. A hub's links are never gathered.
    """
    stars = stored(
        links.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v"))
        .where("u <> v").distinct(),
        "links",
    )
    state = None
    while True:
        check = F.struct(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.hash("u", "v")))
        now = stars.agg(check.alias("state")).first().state
        if now == state or now[0] == 0:
            return stars.select(F.col("u").alias("node"), F.col("v").alias("component"))
        state = now
        both = stars.union(stars.select("v", "u"))
        low = _lowest_neighbour(both).withColumn("low", F.least("u", "low"))
        larger = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        larger = larger.distinct()
        low = _lowest_neighbour(larger)
        smaller = larger.join(low, "u").where("v <> low").select("v", "low")
        stars = stored(smaller.union(low).toDF("u", "v").distinct(), "links")
