"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.llm.common import frozen


def connected_components(links: DataFrame, rounds: int = 50) -> DataFrame:
    """``node`` and ``root`` (the smallest node it is connected to) for every linked node but the roots.

    ``links`` has two columns of one ordered type.  Alternates large-star and small-star steps: each node
    points its larger, then its smaller neighbours at the smallest one it knows, until nothing moves.
    Neighbours are never gathered in one place, so a node may have any number of them.
    """
    a, b = links.columns
    pointers = frozen(links.filter(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct())
    state = None
    for _ in range(rounds):
        both = pointers.unionByName(pointers.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.first("node")).alias("least"))
        large = (both.join(least, "node").filter("root > node")
                 .select(F.col("root").alias("node"), F.col("least").alias("root")).distinct())
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(least, "node").filter("root != least").select(
            F.col("root").alias("node"), F.col("least").alias("root"))
        pointers = frozen(small.unionByName(least.withColumnRenamed("least", "root")).distinct())
        now = pointers.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == state:
            return pointers
        state = now
    raise RuntimeError(f"components did not settle within {rounds} rounds")
