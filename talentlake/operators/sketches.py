"""Approximate and exact distribution reports that stay bounded per task.

Approximate answers use Spark's mergeable sketches, which aggregate
partially on every task: HyperLogLog++ for distinct counts and
Greenwald-Khanna summaries for quantiles. The exact median uses those
summaries to narrow each group to a short band of values, then ranks only
that band, so no task ever holds a whole group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talentlake.sources.workspace import stored

# log2 of the distinct-count sketch's registers: exact or nearly so up to thousands of values.
DISTINCT_SKETCH_SIZE = 14
# Accuracy of the quantile summaries: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10000


def approx_distinct_by(df: DataFrame, key: str, value: str, name: str, size: int = DISTINCT_SKETCH_SIZE) -> DataFrame:
    """Estimated number of distinct non-null ``value`` per ``key``."""
    return df.groupBy(key).agg(F.hll_sketch_estimate(F.hll_sketch_agg(value, size)).alias(name))


def approx_quartiles(df: DataFrame, key: str, value: str, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate 25th, 50th and 75th percentiles of non-null ``value`` per ``key``."""
    q = F.percentile_approx(value, [0.25, 0.5, 0.75], accuracy)
    return (
        df.filter(F.col(value).isNotNull())
        .groupBy(key)
        .agg(q.alias("__q"))
        .select(
            key,
            F.col("__q")[0].cast("double").alias("p25"),
            F.col("__q")[1].cast("double").alias("p50"),
            F.col("__q")[2].cast("double").alias("p75"),
        )
    )


def frequent_values(df: DataFrame, key: str, min_share: float, name: str = "postings") -> DataFrame:
    """Non-null values of ``key`` holding at least ``min_share`` of all rows.

    One aggregation pass: grouping sets produce the per-value counts and the
    grand total together; the threshold reads the total back as a scalar
    subquery over the same (reused) aggregate.
    """
    counted = (
        df.groupingSets([[key], []], key)
        .agg(F.count(F.lit(1)).alias(name), F.grouping_id().alias("__g"))
    )
    total = counted.filter(F.col("__g") == 1).select(name).scalar()
    return counted.filter(
        (F.col("__g") == 0) & F.col(key).isNotNull() & (F.col(name) >= F.lit(min_share) * total)
    ).select(key, name)


def join_on_key(left: DataFrame, right: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Equi-join on ``key`` where null matches null (a group of its own)."""
    r = right.withColumnRenamed(key, "__rk")
    return left.join(r, left[key].eqNullSafe(r["__rk"]), how).drop("__rk")


def exact_median(df: DataFrame, key: str, value: str, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per ``key``: n, exact median, min and max of non-null ``value``.

    The median is the middle sorted value, or the mean of the two middle
    values for an even n. Quantile summaries bound, for each group, a band
    [lo, hi] that must contain both middle ranks; values below the band are
    only counted, and values inside it are counted per distinct value and
    ranked. The band holds about 4 n / accuracy rows per group.
    """
    eps = 3.0 / accuracy
    rows = df.select(key, F.col(value).cast("double").alias("v")).filter(F.col("v").isNotNull())
    stats = rows.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("v").alias("min_v"),
        F.max("v").alias("max_v"),
        F.percentile_approx("v", [0.5 - eps, 0.5 + eps], accuracy).alias("__band"),
    )
    stats = stats.select(
        key, "n", "min_v", "max_v",
        F.col("__band")[0].alias("lo"),
        F.col("__band")[1].alias("hi"),
    )
    # k1 and k2 are the 1-based middle ranks (equal for odd n).
    stats = stats.withColumn("k1", F.floor((F.col("n") + 1) / 2)).withColumn("k2", F.floor(F.col("n") / 2) + 1)
    # Stored, their size is known: Spark sends them to the rows instead of shuffling all rows on a few keys.
    stats = stored(df.sparkSession, stats, "group-bounds")
    joined = join_on_key(rows, stats.select(key, "lo", "hi"), key)
    below = joined.groupBy(key).agg(F.sum((F.col("v") < F.col("lo")).cast("long")).alias("below"))
    band = (
        joined.filter((F.col("v") >= F.col("lo")) & (F.col("v") <= F.col("hi")))
        .groupBy(key, "v")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    w = Window.partitionBy(key).orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = band.withColumn("upto", F.sum("c").over(w))
    ranked = join_on_key(ranked, below, key).withColumn("upto", F.col("upto") + F.col("below"))
    ranked = join_on_key(ranked, stats.select(key, "k1", "k2"), key)
    picks = ranked.groupBy(key).agg(
        F.min_by("v", F.when(F.col("upto") >= F.col("k1"), F.col("upto"))).alias("m1"),
        F.min_by("v", F.when(F.col("upto") >= F.col("k2"), F.col("upto"))).alias("m2"),
    )
    return join_on_key(stats, picks, key, "left").select(
        key,
        F.col("n"),
        ((F.col("m1") + F.col("m2")) / 2).alias("median"),
        F.col("min_v"),
        F.col("max_v"),
    )
