"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentlake.sources.workspace import stored


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every linked node; a component is named by its smallest node.

    Alternates two steps until nothing changes: each node links its larger
    neighbours to the smallest one it knows, then its smaller neighbours and
    itself. Chains halve with each step, so the number of rounds grows with
    the logarithm of the longest chain. A hub's links are only grouped by a
    minimum and joined, never collected. Nulls and links of a node to itself
    are ignored.
    """
    spark = links.sparkSession
    now = stored(
        spark,
        links.dropna(subset=[a, b])
        .select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
        .filter("a <> b")
        .distinct(),
        "links",
    )
    before = None
    while (seen := _fingerprint(now)) != before:
        before = seen
        both = now.union(now.select("b", "a"))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = (
            both.filter("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        )
        larger = stored(spark, larger, "links")
        root = larger.groupBy("a").agg(F.min("b").alias("m"))
        now = stored(
            spark,
            larger.join(root, "a")
            .filter("b <> m")
            .select(F.col("b").alias("a"), F.col("m").alias("b"))
            .union(root)
            .distinct(),
            "links",
        )
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        now.select("b", "b").distinct()
    )
