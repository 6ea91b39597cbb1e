"""Connected components of a distributed link list.

Links are contracted with alternating star steps: every node first points its
larger neighbours, then its smaller ones, at the smallest node it can see.
The number of rounds grows with the logarithm of the longest chain, a node's
neighbours are only ever reduced to their minimum (never gathered in one
place), and each round's links are checkpointed so a lost executor costs one
round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxframe.session import checkpoint_root


def _fingerprint(links: DataFrame) -> tuple:
    row = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return tuple(row)


def connected_components(links: DataFrame) -> DataFrame:
    """Components of undirected ``links`` (its first two columns, of one type).

    Returns (node, component) for every node that has a link to another node;
    ``component`` is the smallest node reachable. Links with a NULL end and
    links from a node to itself are ignored.
    """
    checkpoint_root(links.sparkSession)
    first, second = links.columns[:2]
    a, b = F.col(first), F.col(second)
    # a > b throughout
    stars = links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct().checkpoint()
    seen = _fingerprint(stars)
    while seen[0]:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lowest, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        stars = small.unionByName(lowest.withColumnRenamed("m", "b")).distinct().checkpoint()
        now = _fingerprint(stars)
        if now == seen:
            break
        seen = now
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
