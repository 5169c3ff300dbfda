"""What the crawls covered: cards listed, pages stored, postings accepted and open.

``cards`` are rows of (crawl_day, search_rank, url), one per result card.
``fetches`` are rows of (crawl_day, search_rank, search, url, page_id, accepted),
one per stored page. Both are reduced per url before anything is counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def day_grid(days: DataFrame, column: str, searches: DataFrame) -> DataFrame:
    """Every crawl_day of ``days`` with every value of the ``searches`` column.

    The values are collected: saved searches are few, whatever the crawls hold.
    """
    values = searches.select(column).distinct()
    kind = values.schema[column].dataType
    listed = F.array(*[F.lit(value).cast(kind) for (value,) in values.collect()])
    return days.select("crawl_day").distinct().select("crawl_day", F.explode(listed).alias(column))


def coverage(cards: DataFrame, fetches: DataFrame, grid: DataFrame) -> DataFrame:
    """Per (crawl_day, search_rank) of ``grid``: cards, pages, accepted, and listed urls without an accepted page."""
    place = ["crawl_day", "search_rank"]
    seen = cards.select(*place, "url", F.lit(1).alias("card"), F.lit(0).alias("page"), F.lit(0).alias("ok")).union(
        fetches.select(*place, "url", F.lit(0), F.lit(1), F.col("accepted").cast("int"))
    )
    per_url = seen.groupBy(*place, "url").agg(*[F.sum(c).alias(c) for c in ("card", "page", "ok")])
    counts = per_url.groupBy(*place).agg(
        F.sum("card").alias("cards"),
        F.sum("page").alias("pages"),
        F.sum("ok").alias("accepted"),
        F.count_if((F.col("url") != "") & (F.col("card") > 0) & (F.col("ok") == 0)).alias("missed_urls"),
    )
    return grid.join(counts, place, "left").fillna(0, ["cards", "pages", "accepted", "missed_urls"])


def to_recrawl(cards: DataFrame, fetches: DataFrame) -> DataFrame:
    """Listed urls without an accepted page: where and when they were listed, and what was tried."""
    listed = cards.filter("url != ''").groupBy("url").agg(
        F.min("search_rank").alias("search_rank"), F.max("crawl_day").alias("last_listed")
    )
    tried = fetches.groupBy("url").agg(
        F.max("accepted").alias("accepted"),
        F.count_distinct("page_id").alias("attempts"),
        F.max("crawl_day").alias("last_attempt"),
    )
    return (
        listed.join(tried, "url", "left")
        .filter("accepted IS NULL OR NOT accepted")
        .select("url", "search_rank", "last_listed", F.coalesce("attempts", F.lit(0)).alias("attempts"), "last_attempt")
    )


def open_by_day(fetches: DataFrame, grid: DataFrame) -> DataFrame:
    """Per (crawl_day, search) of ``grid``: urls open, opened and last seen that day.

    A url is open from its first to its last accepted page under the search,
    so the open ones are those opened so far less those last seen before.
    """
    spans = fetches.filter("accepted").groupBy("search", "url").agg(
        F.min("crawl_day").alias("first"), F.max("crawl_day").alias("last")
    )
    turns = spans.select("search", F.posexplode(F.array("first", "last")).alias("ends", "crawl_day"))
    counts = turns.groupBy("crawl_day", "search").agg(
        F.count_if(F.col("ends") == 0).alias("opened"), F.count_if(F.col("ends") == 1).alias("last_seen")
    )
    upto = Window.partitionBy("search").orderBy("crawl_day")  # one row per day
    return (
        grid.join(counts, ["crawl_day", "search"], "left")
        .fillna(0, ["opened", "last_seen"])
        .withColumn("open_postings", F.sum(F.col("opened") - F.col("last_seen")).over(upto) + F.col("last_seen"))
        .select("crawl_day", "search", "open_postings", "opened", "last_seen")
    )


def survival(fetches: DataFrame, latest: Column) -> DataFrame:
    """Per search and stay (days from a url's first to its last accepted page): share of postings open longer.

    This is the product-limit estimate: a url last seen on the ``latest`` day of all
    crawls is still open, and counts among those at risk only up to its stay so far.
    """
    stays = (
        fetches.filter("accepted")
        .groupBy("search", "url")
        .agg(F.min("crawl_day").alias("first"), F.max("crawl_day").alias("last"))
        .select("search", F.date_diff("last", "first").alias("days"), (F.col("last") < latest).alias("ended"))
        .groupBy("search", "days")
        .agg(F.count("*").alias("urls"), F.count_if("ended").alias("closed"))
    )
    longer = Window.partitionBy("search").orderBy(F.desc("days"))  # one row per day
    upto = Window.partitionBy("search").orderBy("days")
    return (
        stays.withColumn("at_risk", F.sum("urls").over(longer))
        .filter("closed > 0")
        .withColumn("open_share", F.product(1 - F.col("closed") / F.col("at_risk")).over(upto))
        .select("search", "days", "at_risk", "closed", "open_share")
    )
