"""Connected components of a graph that is stored as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(id, component) for every id in a link: the smallest id that can be reached.

    Each round first links all greater neighbours of an id to its least one, then all smaller neighbours; this
    ends in stars around the least ids after a number of rounds that grows with the logarithm of the graph.
    Every round is checkpointed, so a lost executor doesn't repeat former rounds.
    """
    pairs = links.select(F.greatest(a, b).alias("id"), F.least(a, b).alias("to")).filter("id != to").distinct().checkpoint()
    state = None
    while (now := pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("id", "to"))).first()) != state:
        state = now
        both = pairs.unionByName(pairs.select(F.col("to").alias("id"), F.col("id").alias("to")))
        least = both.groupBy("id").agg(F.min("to").alias("least")).withColumn("least", F.least("id", "least"))
        large = both.filter("to > id").join(least, "id").select(F.col("to").alias("id"), F.col("least").alias("to"))
        large = large.distinct()
        least = large.groupBy("id").agg(F.min("to").alias("least"))
        small = large.join(least, "id").filter("to != least").select(F.col("to").alias("id"), F.col("least").alias("to"))
        pairs = small.unionByName(least.withColumnRenamed("least", "to")).distinct().checkpoint()
    return pairs.select("id", F.col("to").alias("component")).unionByName(
        pairs.select(F.col("to").alias("id"), F.col("to").alias("component")).distinct()
    )
