"""Pay, title and crawl reports on rows made up for the tests, and their laws on the stored tables."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from talentlake.functions.text import fold_accents
from talentlake.jobs import pages, postings, storage
from talentlake.operators import crawl, market, pay, titles


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def day(n):
    return datetime.date(2024, 9, n)


@pytest.mark.parametrize(
    "text, expected",
    [
        ("De R$ 7.300 a R$ 9.800", (7300, 9800, 8550)),
        ("R$ 950,50", (950.5, 950.5, 950.5)),
        ("Até R$ 8.000", (None, 8000, 8000)),
        ("ATÉ  r$8.000 por mês", (None, 8000, 8000)),
        ("Debate R$ 10", (10, 10, 10)),
        ("de R$ 1.000 até R$ 2.000", (1000, 2000, 1500)),
        ("R$ 1.000.", (1000, 1000, 1000)),
        ("A Combinar", (None, None, None)),
        ("5000", (None, None, None)),
        ("", (None, None, None)),
        (None, (None, None, None)),
    ],
)
def test_pay_range(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string").select(fold_accents("t").alias("t"))
    assert tuple(df.select(pay.pay_range(F.col("t")).alias("p")).select("p.*").first()) == expected


def test_titles_meet_under_one_key(spark):
    rows = ["Engenheira de Dados", " ENGENHEIRO  DE DADOS", "Engenheiro(a) de Dados", "Engenheiro de Dados Pleno",
            "Consultora de Dados", "Engenheira2 de Dados", "Padeira", None]
    df = spark.createDataFrame([(r,) for r in rows], "nome_vaga string")
    out = titles.title_demand(titles.with_title_key(df))
    assert {tuple(r) for r in out.collect()} == {
        ("engenheiro de dados", 3, 3), ("engenheiro de dados pleno", 1, 1), ("consultor de dados", 1, 1),
    }


def test_skill_premium_compares_within_groups(spark):
    rows = [
        ("a", "x", ["sql", "sql"], 10.0), ("a", "x", ["sql"], 14.0), ("a", "x", [], 9.0),
        ("b", "x", ["sql", "aws"], 5.0), ("b", "x", ["aws"], 8.0), ("b", "x", ["sql"], None),
    ]
    schema = "nome_vaga string, nivel_experiencia string, principais_habilidades array<string>, salario double"
    df = spark.createDataFrame(rows, schema)
    # sql: +3 over two postings in a, -3 over one in b; aws has no posting without it in b
    assert [tuple(r) for r in pay.skill_premium(df).collect()] == [("sql", 3, 1.0)]
    more = pay.skill_premium(df.withColumn("salario", F.col("salario") + 100))
    assert [tuple(r) for r in more.collect()] == [("sql", 3, 1.0)]
    assert pay.skill_premium(df.limit(0)).collect() == []


def test_unrecognized_values(spark):
    rows = [("01/09/2024", "CLT"), ("logo", "clt"), ("logo", None), (None, "")]
    df = spark.createDataFrame(rows, "data_publicacao string, modelo_contrato string")
    assert {tuple(r) for r in market.unrecognized_values(df).collect()} == {
        ("data_publicacao", "logo", 2, 0.5), ("modelo_contrato", "clt", 1, 0.25), ("modelo_contrato", "", 1, 0.25),
    }


@pytest.fixture(scope="module")
def crawled(spark):
    cards = [(day(1), 1, "u"), (day(1), 1, "u"), (day(1), 1, "v"), (day(2), 1, "u"), (day(2), 2, None), (day(2), 2, "")]
    fetches = [
        (day(1), 1, "s", "u", 10, True), (day(1), 1, "s", "v", 11, False), (day(1), 1, "s", "v", 11, False),
        (day(3), 1, "s", "u", 12, True), (day(2), 2, "t", "w", 13, True), (day(3), 1, "s", "w", 14, True),
    ]
    return (
        spark.createDataFrame(cards, "crawl_day date, search_rank int, url string"),
        spark.createDataFrame(
            fetches, "crawl_day date, search_rank int, search string, url string, page_id long, accepted boolean"
        ),
    )


def test_coverage_of_every_day_and_search(crawled):
    cards, fetches = crawled
    grid = crawl.day_grid(fetches, "search_rank", fetches)
    assert {tuple(r) for r in crawl.coverage(cards, fetches, grid).collect()} == {
        (day(1), 1, 3, 3, 1, 1), (day(2), 1, 1, 0, 0, 1), (day(3), 1, 0, 2, 2, 0),
        (day(1), 2, 0, 0, 0, 0), (day(2), 2, 2, 1, 1, 0), (day(3), 2, 0, 0, 0, 0),
    }


def test_urls_to_crawl_again(crawled):
    assert [tuple(r) for r in crawl.to_recrawl(*crawled).collect()] == [("v", 1, day(1), 1, day(1))]


def test_open_postings(crawled):
    _, fetches = crawled
    grid = crawl.day_grid(fetches, "search", fetches)
    assert {tuple(r) for r in crawl.open_by_day(fetches, grid).collect()} == {
        (day(1), "s", 1, 1, 0), (day(2), "s", 1, 0, 0), (day(3), "s", 2, 1, 2),
        (day(1), "t", 0, 0, 0), (day(2), "t", 1, 1, 1), (day(3), "t", 0, 0, 0),
    }


def test_coverage_adds_up_to_the_tables(spark, folder):
    rows = pages.crawl_coverage(spark, folder).collect()
    assert len({(r.crawl_day, r.search_rank) for r in rows}) == len(rows)
    assert sum(r.cards for r in rows) == pages.listing_cards(spark, folder).count()
    assert sum(r.pages for r in rows) == spark.read.parquet(f"{folder}/detail_pages.parquet").count()
    assert sum(r.accepted for r in rows) == pages.extract_postings(spark, folder).count()


def test_pay_by_title_counts_each_current_posting_once(spark, folder):
    current = storage.upsert_current_postings(spark, folder)
    expected = titles.title_pay(titles.with_title_key(current.select(
        *[fold_accents(c).alias(c) for c in ("nome_vaga", "faixa_salario")]
    )))
    got = pages.advertised_pay_by_title(spark, folder)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_one_row_per_key(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    ids = spark.read.parquet(f"{folder}/bronze_postings.parquet").select("id").distinct().count()
    assert postings.numeric_salary(spark, folder).count() == ids
    for job, key in (
        (postings.title_normalized_demand, ["title_key"]),
        (postings.unrecognized_values, ["field", "value"]),
        (postings.skill_salary_premium, ["skill"]),
        (pages.recrawl_list, ["url"]),
        (pages.open_postings_by_day, ["crawl_day", "search"]),
    ):
        rows = job(spark, folder).select(*key).collect()
        assert len(set(rows)) == len(rows)
