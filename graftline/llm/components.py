"""Connected components of a link table, as repeated joins that never gather a group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graftline.session import materialize


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Return ``(node, root)`` for every node of ``links``; the root is the smallest node reachable.

    Alternates the large-star and small-star steps: each relinks a node's neighbours to the
    smallest node it knows, so chains shrink to stars in a number of steps that grows with the
    logarithm of the component size. Minima are combined before each shuffle. Every step is
    written to the shared work folder, so that a lost executor repeats one step only.
    """
    x, y = F.col(a), F.col(b)
    pairs = links.where(x != y).select(F.greatest(x, y).alias("u"), F.least(x, y).alias("v")).distinct()
    pairs = materialize(pairs)
    seen = _fingerprint(pairs)
    while seen[0]:
        pairs = materialize(_small_star(_large_star(pairs)))
        now = _fingerprint(pairs)
        if now == seen:
            break
        seen = now
    roots = pairs.groupBy("v").agg(F.first("v").alias("root"))
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
        roots.select(F.col("v").alias("node"), "root")
    )


def _large_star(pairs: DataFrame) -> DataFrame:
    both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
    lowest = both.groupBy("u").agg(F.min("v").alias("low")).withColumn("low", F.least("low", "u"))
    return both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()


def _small_star(pairs: DataFrame) -> DataFrame:
    lowest = pairs.groupBy("u").agg(F.min("v").alias("low"))
    moved = pairs.join(lowest, "u").where("v != low").select(F.col("v").alias("u"), F.col("low").alias("v"))
    return moved.unionByName(lowest.withColumnRenamed("low", "v")).distinct()


def _fingerprint(pairs: DataFrame) -> tuple:
    """Row count and order-free hash sum: equal for equal tables."""
    return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
