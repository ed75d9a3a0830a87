"""Comparing the members of candidate groups of any size in tasks of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def in_blocks(members: DataFrame, block_rows: int) -> DataFrame:
    """``(key, node, low, high)``: rows whose ``(key, low, high)`` groups hold every two members once.

    ``members`` has distinct rows of ``key`` and ``node``. A group is dealt into blocks of about
    ``block_rows`` nodes, and every two blocks meet in a group of their own. Of the keys that have the
    same members only one stays.
    """
    groups = (
        members.groupBy("key")
        .agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("node")).alias("who"), F.min("node").alias("least"))
        .groupBy("n", "who", "least").agg(F.min("key").alias("key"))
        .select("key", F.ceil(F.col("n") / block_rows).cast("long").alias("blocks"))
    )
    partners = F.when(F.col("blocks") == 1, F.array(F.lit(0).cast("long"))).otherwise(
        F.expr("filter(sequence(0, blocks - 1), x -> x <> block)")
    )
    return (
        members.join(groups, "key").withColumn("block", F.expr("pmod(xxhash64(node), blocks)"))
        .withColumn("partner", F.explode(partners))
        .select(
            "key", "node", F.least("block", "partner").alias("low"),
            F.greatest("block", "partner").alias("high"),
        )
    )
