"""Helpers shared by the corpus operators: landed tables, size-checked broadcasts, connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketspark.session import materialize

# Most rows of a key list that may be sent to every executor (8 bytes a row, 16 MB with its hash table).
BROADCAST_ROWS = 500_000


def landed(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def broadcast_if_small(keys: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast of a narrow key list only after counting it; a longer list joins by shuffle."""
    return F.broadcast(keys) if keys.count() <= max_rows else keys


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b); a component is named by its smallest node.

    Alternates two steps until the edge set stands still: every node's larger neighbours, then its
    smaller ones, are relinked to the smallest node it knows. Both steps are one aggregate and one
    equi-join, so a hub with very many neighbours is a hot join key, which adaptive execution splits,
    and never one task's group. The number of steps grows with the logarithm of the longest chain.
    """
    edges = materialize(edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                        .where("u != v").distinct())
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
            low.where("m < u").select("u", F.col("m").alias("v"))).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v").unionByName(
            low.select("u", F.col("m").alias("v"))).distinct()
        edges = materialize(small)
        after = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if after == before:
            break
        before = after
    roots = edges.select(F.col("v").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
