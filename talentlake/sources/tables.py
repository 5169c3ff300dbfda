"""Readers for the stored tables: searches, listing and detail pages, bronze postings.

Every table is one Parquet data set under a folder, ``{folder}/{name}.parquet``.
Reads declare their schema so no inference pass runs, and column pruning and
filters reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlake.schema import (
    BRONZE_SCHEMA,
    DETAIL_PAGES_SCHEMA,
    LISTING_PAGES_SCHEMA,
    TEXT_COLUMNS,
)


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a batch input over the cluster when it arrives in fewer partitions.

    A table stored as one large file is scanned as one partition, which
    would leave the per-row work (HTML parsing, text folding, splitting) to
    one task. Inputs that already span the cluster are left alone, so at
    scale this adds no shuffle.
    """
    if df.isStreaming:
        return df
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def in_portions(df: DataFrame, rows: int) -> DataFrame:
    """``df``, dealt anew if one of its partitions has more than ``rows`` rows, so that no task gets many more."""
    sizes = df.groupBy(F.spark_partition_id()).count()
    total, largest = sizes.agg(F.sum("count"), F.max("count")).first()
    return df if (largest or 0) <= rows else df.repartition(-(-total // rows))


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_searches(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "searches")


def read_detail_pages(spark: SparkSession, folder: str) -> DataFrame:
    return spread(spark.read.schema(DETAIL_PAGES_SCHEMA).parquet(table_path(folder, "detail_pages")))


def read_listing_pages(spark: SparkSession, folder: str) -> DataFrame:
    return spread(spark.read.schema(LISTING_PAGES_SCHEMA).parquet(table_path(folder, "listing_pages")))


def read_bronze_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze postings exactly as stored, '' and null kept apart."""
    return spread(spark.read.schema(BRONZE_SCHEMA).parquet(table_path(folder, "bronze_postings")))


def empty_as_null(df: DataFrame, columns=None) -> DataFrame:
    """Read '' as null in text columns, as a CSV reader does."""
    columns = TEXT_COLUMNS if columns is None else columns
    return df.select(
        *[F.nullif(F.col(c), F.lit("")).alias(c) if c in columns else F.col(c) for c in df.columns]
    )


def read_bronze_as_landed(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze postings as the landing CSV reads them: '' counts as null."""
    return empty_as_null(read_bronze_postings(spark, folder))
