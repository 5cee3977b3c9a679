"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hammerprice.session import ensure_checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root): every node of ``edges`` (a, b) with the smallest node it is connected to.

    Alternates two steps until nothing changes. The first links the larger neighbours of each
    node to the smallest one, the second does so with the smaller neighbours. No step gathers the
    neighbours of a node, and the graph never grows. Each round is checkpointed, which
    keeps the plan short and survives lost executors.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = edges.filter("a != b").distinct().checkpoint()
    state = None
    while True:
        both = edges.select("a", "b").union(edges.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        larger = both.filter("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("root"))
        smaller = larger.join(lowest, "a")
        edges = (smaller.filter("b != root").select(F.col("b").alias("a"), F.col("root").alias("b"))
                 .union(lowest.select("a", F.col("root").alias("b"))).distinct().checkpoint())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
