"""Streaming jobs run to completion over the stored tables.

Each runs its stream with an available-now trigger under a fresh folder in
the shared checkpoint folder, then returns the sink read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from talentlake.jobs import RUN_DAY
from talentlake.sources.workspace import new_run_folder
from talentlake.streaming import jobs as S


def stream_extract_postings(spark: SparkSession, folder: str) -> DataFrame:
    root = new_run_folder(spark, "stream-extract")
    S.drain(S.start_extraction(S.page_stream(spark, folder), root, f"{root}/_checkpoint"))
    return S.read_stream_output(spark, f"{root}/postings", S.STREAM_POSTING_COLUMNS)


def stream_daily_fetches(spark: SparkSession, folder: str) -> DataFrame:
    root = new_run_folder(spark, "stream-fetches")
    S.drain(S.start_daily_fetches(S.page_stream(spark, folder), f"{root}/daily", f"{root}/_checkpoint"))
    return S.read_stream_output(spark, f"{root}/daily", ["crawl_day", "site", "pages", "accepted"])


def stream_market_counts(spark: SparkSession, folder: str, as_of: str = RUN_DAY) -> DataFrame:
    root = new_run_folder(spark, "stream-market")
    S.drain(S.start_market_counts(S.bronze_stream(spark, folder), as_of, f"{root}/counts", f"{root}/_checkpoint"))
    return S.read_stream_output(spark, f"{root}/counts", ["dimension", "value", "postings"])
