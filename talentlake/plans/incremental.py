"""Incremental upkeep: silver per crawl day, one current posting per url, and the history of each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlake.operators.history import posting_versions
from talentlake.plans.silver import build_silver
from talentlake.schema import CURRENT_COLUMNS
from talentlake.sources.layers import read_layer, write_layer
from talentlake.sources.tables import empty_as_null


def silver_by_day(extracted: DataFrame) -> DataFrame:
    """Silver rules per crawl day, relative dates counted from that day.

    ``extracted`` holds landing rows with a ``crawl_day`` column. Repeated
    rows are dropped within a day only, since the day is part of the row.
    '' counts as null, as it does after landing.
    """
    return build_silver(empty_as_null(extracted), F.col("crawl_day"))


def write_parts(df: DataFrame, path: str, by: str, parts: DataFrame | None = None) -> None:
    """Write rows partitioned by ``by``, replacing only the parts present.

    ``parts`` (rows of ``by``) names parts to replace even if no row is left
    for them: each gets a row without values, which ``read_parts`` leaves out.
    Rows are gathered by part first, so a part has few files; a large one is split.
    """
    if parts is not None:
        df = df.unionByName(parts.select(by).distinct(), allowMissingColumns=True)
    (
        df.hint("rebalance", by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(by)
        .parquet(path)
    )


def read_parts(spark: SparkSession, path: str, by: str) -> DataFrame:
    """The rows that ``write_parts`` wrote."""
    rows = spark.read.parquet(path)
    return rows.dropna("all", subset=[c for c in rows.columns if c != by])


def write_days(df: DataFrame, path: str, days: DataFrame | None = None) -> None:
    write_parts(df, path, "crawl_day", days)


def read_days(spark: SparkSession, path: str) -> DataFrame:
    return read_parts(spark, path, "crawl_day")


# ------------------------------------------------------------ current postings

def latest_per_url(rows: DataFrame) -> DataFrame:
    """One row per url: the one with the greatest fetched_at, ties by greatest page_id.

    ``max_by`` aggregates partially before the shuffle, so a url fetched on
    many days sends one candidate per task.
    """
    value = F.struct(*[F.col(c) for c in CURRENT_COLUMNS if c != "url"])
    best = rows.groupBy("url").agg(
        F.max_by(value, F.struct("fetched_at", "page_id")).alias("__best")
    )
    return best.select("url", *[F.col(f"__best.{c}").alias(c) for c in CURRENT_COLUMNS if c != "url"])


def merge_batches(rows: DataFrame, target: str, batches: DataFrame | None = None) -> DataFrame:
    """Merge accepted posting rows, with the name of their ``batch``, into the postings under ``target``.

    Every batch is one part of a plain table; a batch that comes again replaces
    its part, even with no rows left if ``batches`` names it. The latest row
    per url over all parts is then written as the current postings, and returned.
    """
    spark = rows.sparkSession
    write_parts(rows.select("batch", *CURRENT_COLUMNS), f"{target}/batches", "batch", batches)
    write_layer(latest_per_url(accepted_rows(spark, target)), f"{target}/current")
    return read_layer(spark, f"{target}/current")


def accepted_rows(spark: SparkSession, target: str) -> DataFrame:
    """The accepted rows of all batches merged into ``target``."""
    return read_parts(spark, f"{target}/batches", "batch").select(*CURRENT_COLUMNS)


# ------------------------------------------------------------ history

def record_history(rows: DataFrame, target: str, batches: DataFrame | None = None) -> DataFrame:
    """Add accepted posting rows, with the name of their ``batch``, to the history under ``target``.

    Batches are kept as in ``merge_batches``. Versions are drawn up anew from all of them, since a
    late page can split a version or join two.
    """
    spark = rows.sparkSession
    write_parts(rows.select("batch", *CURRENT_COLUMNS), f"{target}/batches", "batch", batches)
    write_layer(posting_versions(accepted_rows(spark, target)), f"{target}/history")
    return read_layer(spark, f"{target}/history")
