"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbflow.llm.shared import settle


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id reachable, for every id in ``links(a, b)``.

    Alternates two steps until nothing changes: every node hands its smallest
    neighbour to its larger neighbours, then to its smaller ones. The number of
    rounds grows with the logarithm of the graph's size, edges never multiply,
    and each round is written to the shared folder.
    """
    edges = settle(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        far = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        far = far.unionByName(edges.groupBy("a").agg(F.min("b").alias("b"))).distinct()
        near = far.groupBy("a").agg(F.min("b").alias("least"))
        joined = far.join(near, "a")
        edges = settle(joined.select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e")).select("e.a", "e.b").where("a != b").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    ids = edges.groupBy("a").agg(F.min("b").alias("component")).withColumnRenamed("a", "id")
    return settle(ids.unionByName(edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()))
