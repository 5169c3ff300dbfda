"""Stored detail pages to raw posting rows in the ten-column landing schema.

Each page is parsed once: the parsed elements are written as a Parquet
table under the run's work folder and every later step reads that table.
Pages lacking a required element go to a quarantine table with the names
of what they lack; accepted rows are numbered 1..n in search order, card
position and page id, and their lists are flattened into text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlake.operators import extract as X
from talentlake.schema import RAW_COLUMNS
from talentlake.sources.layers import read_layer, write_layer


def parsed_postings(spark: SparkSession, pages: DataFrame, work: str) -> DataFrame:
    """Parse every page once into ``{work}/parsed`` and return it with posting fields."""
    path = f"{work.rstrip('/')}/parsed"
    write_layer(X.parse_detail_pages(pages), path)
    return X.with_posting_fields(read_layer(spark, path))


def flatten(accepted: DataFrame) -> DataFrame:
    """Posting rows with the two lists joined into text, other columns kept."""
    return accepted.withColumn("beneficios", X.flatten_benefits()).withColumn(
        "descricao_vaga", X.flatten_description()
    )


def extract_batch(spark: SparkSession, pages: DataFrame, work: str) -> tuple[DataFrame, DataFrame]:
    """(numbered postings, reject report); the report is written to ``{work}/quarantine``.

    Postings keep their page columns next to the ten landing columns (pick
    those with ``landing_rows``); ids follow search rank, card position and
    page id.
    """
    postings = parsed_postings(spark, pages, work)
    accepted, rejects = X.split_rejects(postings)
    quarantine = f"{work.rstrip('/')}/quarantine"
    write_layer(X.reject_report(rejects), quarantine)
    numbered = X.assign_ids(flatten(accepted))
    return numbered, read_layer(spark, quarantine)


def extract_with_pages(spark: SparkSession, pages: DataFrame, work: str) -> DataFrame:
    """Accepted, flattened rows with their page columns (no ids), parsing once.

    The reject report is written to ``{work}/quarantine``.
    """
    accepted, rejects = X.split_rejects(parsed_postings(spark, pages, work))
    write_layer(X.reject_report(rejects), f"{work.rstrip('/')}/quarantine")
    return flatten(accepted)


def landing_rows(postings: DataFrame) -> DataFrame:
    """Keep the ten landing columns, ids as long."""
    return postings.select(F.col("id").cast("bigint").alias("id"), *RAW_COLUMNS[1:])
