"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def connected_components(edges: DataFrame, path: str) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node of edges (a, b).

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its smallest one, then its smaller neighbours likewise
    (large star and small star). Each edge list is written below ``path``, a new
    folder, so a lost executor repeats one step only. Rounds grow with the
    logarithm of the longest chain.
    """
    spark = edges.sparkSession
    edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct().write.parquet(f"{path}/0")
    now, state, step = spark.read.parquet(f"{path}/0"), None, 0
    while True:
        found = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found[0] == 0 or found == state:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                now.select("b", "b")).groupBy("node").agg(F.min("component").alias("component"))
        state, step = found, step + 1
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        small.union(least.select("a", "m")).distinct().write.parquet(f"{path}/{step}")
        now = spark.read.parquet(f"{path}/{step}")
