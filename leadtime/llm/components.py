"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadtime.session import run_folder


def _towards_smallest(edges: DataFrame) -> DataFrame:
    """Connect the neighbours of each node with the smallest of them, itself included."""
    least = edges.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return edges.join(least, "a")


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for each node of an edge.

    ``edges`` has long columns ``a`` and ``b``. Each pass first hangs every
    node's larger neighbours below its smallest one, then its smaller ones,
    until nothing moves; that takes about as many passes as the logarithm of
    the largest component. Minima are formed before the shuffle, so a node may
    have any number of neighbours. Each pass is written to the shared work
    folder, which cuts the lineage.
    """
    spark, folder, last, step = edges.sparkSession, run_folder(edges.sparkSession, "components"), None, 0
    edges = edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    while True:
        edges.write.parquet(f"{folder}/{step}")
        edges = spark.read.parquet(f"{folder}/{step}")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == last:
            break
        last, step = now, step + 1
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _towards_smallest(both).filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        small = _towards_smallest(large)
        edges = (
            small.filter("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
            .unionByName(small.select("a", F.col("least").alias("b")))
            .filter("a != b")
            .distinct()
        )
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )
