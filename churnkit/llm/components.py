"""Connected components of a graph too large for one machine.

Alternates two steps until nothing changes: every node tells its larger neighbours
about its smallest neighbour, then every node points its smaller neighbours to the
smallest.  The edges shrink to one star per component in a number of steps that
grows with the logarithm of the graph's size.  Each step is stored in the shared
checkpoint folder, so a lost executor costs one step at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit.plans.storage import new_run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder that all executors share, and read it back."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def point_to_smallest(edges: DataFrame, larger: bool) -> DataFrame:
    """From edges (a, b), link neighbours of each node to its smallest one: its
    larger neighbours, or (``larger`` false) the node itself and its smaller ones."""
    both = edges.union(edges.select("b", "a")) if larger else edges
    smallest = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    if larger:
        moved = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = both.join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        moved = moved.union(smallest.select("a", F.col("m").alias("b")))
    return moved.where("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``edges`` has two columns of any one ordered type.  Returns (node, root) for
    every node that is not itself the smallest of its component."""
    a, b = edges.columns
    edges = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct()
    seen = None
    while True:
        edges = stored(point_to_smallest(point_to_smallest(edges, True), False), "components")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = now
