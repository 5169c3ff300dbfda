"""Jobs that write and read layers: CSV landing and bronze, Parquet layers,
the resumable daily refresh, silver per crawl day, current postings and their history.

Each writes under a fresh folder in the session's shared checkpoint folder
and returns what it wrote, read back.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession

from talentlake.jobs import RUN_DAY
from talentlake.plans import incremental as INC
from talentlake.plans.extraction import extract_batch, extract_with_pages, landing_rows
from talentlake.plans.refresh import run_pipeline
from talentlake.schema import BRONZE_SCHEMA, RAW_COLUMNS, RAW_SCHEMA
from talentlake.sources.csv import read_raw_csv as read_csv
from talentlake.sources.csv import write_raw_csv as write_csv
from talentlake.sources.layers import land_batch as land
from talentlake.sources.layers import promote_to_bronze as promote
from talentlake.sources.layers import read_layer as read_parquet_layer
from talentlake.sources.layers import write_layer as write_parquet_layer
from talentlake.sources.tables import read_bronze_postings, read_detail_pages
from talentlake.sources.workspace import layer_folder, new_run_folder


def write_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze written twice to one Parquet folder; only the second write remains."""
    path = new_run_folder(spark, "layer")
    bronze = read_bronze_postings(spark, folder)
    write_parquet_layer(bronze, path)
    write_parquet_layer(bronze, path)
    return read_parquet_layer(spark, path)


def read_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze stored as a Parquet layer, scanned with its stored schema."""
    path = new_run_folder(spark, "layer")
    write_parquet_layer(read_bronze_postings(spark, folder), path)
    return read_parquet_layer(spark, path)


def write_raw_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze written as landing CSV and read back with the declared schema."""
    path = new_run_folder(spark, "csv")
    write_csv(read_bronze_postings(spark, folder), path)
    return read_csv(spark, path, BRONZE_SCHEMA)


def read_raw_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze landed as CSV, read with the declared schema and no inference."""
    path = new_run_folder(spark, "csv")
    write_csv(read_bronze_postings(spark, folder), path)
    return read_csv(spark, path, BRONZE_SCHEMA)


def land_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Extracted postings published to a landing folder, read back."""
    root = new_run_folder(spark, "land")
    rows, _ = extract_batch(spark, read_detail_pages(spark, folder), f"{root}/work")
    landing = f"{root}/landing"
    land(landing_rows(rows), landing)
    return read_csv(spark, landing, RAW_SCHEMA)


def promote_to_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze postings landed as CSV, then copied to a bronze folder; bronze read back."""
    root = new_run_folder(spark, "promote")
    write_csv(read_bronze_postings(spark, folder), f"{root}/landing")
    return promote(spark, f"{root}/landing", f"{root}/bronze", BRONZE_SCHEMA)


def daily_refresh(spark: SparkSession, folder: str, as_of: str = RUN_DAY, run_key: str | None = None) -> DataFrame:
    """Stored detail pages to gold through every layer under one root.

    A run replaces the layers of the last one. A call for the same day and
    pages as a run that stopped resumes it after its last completed stage.
    """
    return run_pipeline(spark, read_detail_pages(spark, folder), layer_folder(spark, "refresh"), as_of, run_key)


def silver_by_crawl_day(spark: SparkSession, folder: str) -> DataFrame:
    """Silver per crawl day, written partitioned by day and read back."""
    root = new_run_folder(spark, "silver-by-day")
    rows, _ = extract_batch(spark, read_detail_pages(spark, folder), f"{root}/work")
    extracted = rows.select(*RAW_COLUMNS, "crawl_day")
    path = f"{root}/silver"
    INC.write_days(INC.silver_by_day(extracted), path, days=extracted)
    return INC.read_days(spark, path).select("crawl_day", *RAW_COLUMNS)


def _accepted_by_day(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Accepted rows, each crawl day a batch; rejected pages go to a quarantine table under ``root``."""
    return extract_with_pages(spark, read_detail_pages(spark, folder), f"{root}/work").withColumnRenamed("crawl_day", "batch")


def upsert_current_postings(spark: SparkSession, folder: str) -> DataFrame:
    """One current posting per url: every crawl day merged as a batch, the latest fetched page wins."""
    root = new_run_folder(spark, "current")
    return INC.merge_batches(_accepted_by_day(spark, folder, root), f"{root}/target")


def posting_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each posting over the crawls, and how long it held."""
    root = new_run_folder(spark, "history")
    return INC.record_history(_accepted_by_day(spark, folder, root), f"{root}/target")
