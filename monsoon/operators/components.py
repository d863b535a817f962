"""Connected components of a graph held in a DataFrame, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monsoon.session import run_dir


def _lowest(edges: DataFrame) -> DataFrame:
    return edges.groupBy("u").agg(F.min("v").alias("low"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours of every node to its smallest neighbour."""
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    low = _lowest(both).select("u", F.least("u", "low").alias("low"))
    return both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link the smaller neighbours of every node, and the node, to the smallest of them."""
    low = _lowest(edges)
    moved = edges.join(low, "u").where("v > low").select(F.col("v").alias("u"), F.col("low").alias("v"))
    return moved.union(low.select("u", F.col("low").alias("v"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node with a link to a
    smaller one; a node that is the smallest of its component has no row.

    ``edges`` has two bigint columns. Null ends and loops are ignored, repeats are harmless. Each
    step is written to the shared folder, so a lost executor never sends the loop back to its
    start, and only a count and a checksum reach the Spark driver. The number of steps grows with
    the logarithm of the longest path.
    """
    spark = edges.sparkSession
    folder = run_dir(spark, "components")
    a, b = edges.columns
    now = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(f"`{a}` <> `{b}`").distinct()
    seen, step = None, 0
    while True:
        path = f"{folder}/step={step}"
        now.write.parquet(path)
        now = spark.read.schema("u long, v long").parquet(path)
        state = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            return now.select(F.col("u").alias("node"), F.col("v").alias("component"))
        seen, step = state, step + 1
        now = _small_star(_large_star(now))
