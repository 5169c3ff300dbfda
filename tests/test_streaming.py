"""Streams give the batch answer, and a restart from the checkpoint neither loses nor repeats rows."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from talentlake.jobs.postings import count_by_contract, count_by_location, count_by_seniority
from talentlake.operators import extract as X
from talentlake.plans.extraction import flatten
from talentlake.sources.tables import read_detail_pages
from talentlake.streaming import jobs as S

from compare import rows_of_spark


def split_table(src, dst_dir, name, parts):
    """Write a table as ``parts`` files in ``dst_dir``, in row order (named to stream in order)."""
    table = pq.read_table(src)
    n = table.num_rows
    os.makedirs(dst_dir, exist_ok=True)
    step = -(-n // parts)
    names = []
    for i in range(parts):
        part = os.path.join(dst_dir, f"{name}.parquet.part{i}")
        pq.write_table(table.slice(i * step, step), part)
        names.append(part)
    return names


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


def batch_postings(spark, folder):
    accepted, _ = X.split_rejects(X.with_posting_fields(X.parse_detail_pages(read_detail_pages(spark, folder))))
    return flatten(accepted).select(*S.STREAM_POSTING_COLUMNS)


def test_stream_extraction_restart_no_loss_no_repeat(spark, folder, scratch):
    staged = f"{scratch}/staged"
    parts = split_table(f"{folder}/detail_pages.parquet", f"{scratch}/all", "detail_pages", 3)
    os.makedirs(staged)
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    pages = (
        spark.readStream.schema(read_detail_pages(spark, folder).schema)
        .option("pathGlobFilter", "detail_pages.parquet*").option("maxFilesPerTrigger", 1).parquet(staged)
    )
    os.link(parts[0], os.path.join(staged, os.path.basename(parts[0])))
    S.drain(S.start_extraction(pages, out, ck))
    for p in parts[1:]:
        os.link(p, os.path.join(staged, os.path.basename(p)))
    S.drain(S.start_extraction(pages, out, ck))
    S.drain(S.start_extraction(pages, out, ck))
    got = S.read_stream_output(spark, f"{out}/postings", S.STREAM_POSTING_COLUMNS)
    assert rows_of_spark(got) == rows_of_spark(batch_postings(spark, folder))
    rejects = spark.read.parquet(f"{out}/quarantine").count()
    assert got.count() + rejects == read_detail_pages(spark, folder).count()


def test_stream_daily_fetches_match_batch(spark, folder, scratch):
    S.drain(S.start_daily_fetches(S.page_stream(spark, folder), f"{scratch}/daily", f"{scratch}/ck"))
    got = S.read_stream_output(spark, f"{scratch}/daily", ["crawl_day", "site", "pages", "accepted"])
    postings = X.with_posting_fields(X.parse_detail_pages(read_detail_pages(spark, folder)))
    want = postings.groupBy("crawl_day", "site").agg(
        F.count(F.lit(1)).alias("pages"), F.sum((F.size("missing") == 0).cast("long")).alias("accepted")
    )
    assert rows_of_spark(got) == rows_of_spark(want)


def test_stream_market_counts_match_batch(spark, folder, scratch):
    S.drain(S.start_market_counts(S.bronze_stream(spark, folder), "2024-11-13", f"{scratch}/c", f"{scratch}/ck"))
    got = S.read_stream_output(spark, f"{scratch}/c", ["dimension", "value", "postings"])
    want = (
        count_by_location(spark, folder).select(F.lit("localizacao"), "localizacao", "quantidade_vagas_por_localizacao")
        .union(count_by_contract(spark, folder).select(F.lit("modelo_contrato"), "modelo_contrato", "quantidade_por_contrato"))
        .union(count_by_seniority(spark, folder).select(F.lit("nivel_experiencia"), "nivel_experiencia", "quantidade_por_nivel_experiencia"))
    )
    assert rows_of_spark(got) == rows_of_spark(want)
