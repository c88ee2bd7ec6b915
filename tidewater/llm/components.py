"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """The smallest node reachable (``component``) from every ``node`` of the edges (``a``, ``b``).

    Alternates two steps that hang each node's neighbours on its smallest
    neighbour, first the larger ones and then the smaller ones, until every
    component is a star. The number of steps grows with the logarithm of the
    graph's size. Every step is written to ``folder``, so that a lost executor
    costs one step and plans stay short.
    """
    spark = edges.sparkSession
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    before, step = None, 0
    while True:
        both = edges.union(edges.select("b", "a")).toDF("a", "b")
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b").distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        smaller.select("e.*").where("a != b").distinct().write.parquet(f"{folder}/{step}")
        edges = spark.read.parquet(f"{folder}/{step}")
        # Equal sums of hashes over equal counts: the step has changed nothing.
        now = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before, step = now, step + 1
