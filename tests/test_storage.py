"""Layer round trips, the resumable refresh and the incremental builds."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from talentlake.plans import incremental as INC
from talentlake.plans.refresh import STAGES, completed_stages, fingerprint, run_pipeline
from talentlake.schema import BRONZE_SCHEMA, DETAIL_PAGES_SCHEMA, RAW_COLUMNS
from talentlake.sources.csv import read_raw_csv, write_raw_csv
from talentlake.sources.layers import land_batch, promote_to_bronze, read_layer, write_layer
from talentlake.sources.tables import read_detail_pages

from compare import rows_of_spark

# Made-up postings with awkward text: separators, quotes, line breaks,
# accents, combining marks, no-break spaces, emoji, blanks and nulls.
AWKWARD = [
    (1, "Analista de Dados", "Soluções 1", "Sênior", "Publicada ontem", "A Combinar", "São Paulo, SP", "Regime CLT",
     "VR, VT", 'Power BI; "big data"\nkafka', 5000.5),
    (2, "Data Engineer", " Dados ", "", "2024-11-05", "A Combinar", "40h semanais", "PJ", "", "python sql", None),
    (3, None, "é x", None, None, None, None, None, None, "🚀 ok;\r\nfim " + "x" * 40000, 1e7),
    (3, None, "é x", None, None, None, None, None, None, "🚀 ok;\r\nfim " + "x" * 40000, 1e7),
]


def landed(rows):
    return [tuple(None if v == "" else v for v in r) for r in rows]


def test_csv_round_trip_keeps_awkward_text(spark, scratch):
    df = spark.createDataFrame(AWKWARD, BRONZE_SCHEMA).repartition(3)
    write_raw_csv(df, f"{scratch}/csv")
    back = read_raw_csv(spark, f"{scratch}/csv", BRONZE_SCHEMA)
    assert rows_of_spark(back) == rows_of_spark(spark.createDataFrame(landed(AWKWARD), BRONZE_SCHEMA))
    with open(next(os.path.join(f"{scratch}/csv", f) for f in sorted(os.listdir(f"{scratch}/csv")) if f.endswith(".csv")), encoding="utf-8") as fh:
        header = fh.readline().rstrip("\n")
    assert header == ";".join(RAW_COLUMNS + ["salario"])


def test_layers_replace_previous_contents(spark, scratch):
    df = spark.createDataFrame(AWKWARD, BRONZE_SCHEMA)
    write_layer(df, f"{scratch}/layer")
    write_layer(df.limit(1), f"{scratch}/layer")
    assert read_layer(spark, f"{scratch}/layer").count() == 1
    land_batch(df, f"{scratch}/landing")
    land_batch(df, f"{scratch}/landing")
    assert read_raw_csv(spark, f"{scratch}/landing", BRONZE_SCHEMA).count() == len(AWKWARD)


def test_promote_keeps_landing(spark, scratch):
    df = spark.createDataFrame(AWKWARD, BRONZE_SCHEMA)
    land_batch(df, f"{scratch}/landing")
    before = sorted(os.listdir(f"{scratch}/landing"))
    bronze = promote_to_bronze(spark, f"{scratch}/landing", f"{scratch}/bronze", BRONZE_SCHEMA)
    assert rows_of_spark(bronze) == rows_of_spark(read_raw_csv(spark, f"{scratch}/landing", BRONZE_SCHEMA))
    assert sorted(os.listdir(f"{scratch}/landing")) == before


@pytest.fixture(scope="module")
def small_pages(spark, data_dir):
    return read_detail_pages(spark, os.path.join(data_dir, "sf0.001"))


def gold_rows(spark, root):
    return rows_of_spark(read_layer(spark, f"{root}/gold"))


def test_refresh_resumes_after_each_stage(spark, small_pages, scratch):
    whole = run_pipeline(spark, small_pages, f"{scratch}/whole", "2024-11-13", "k")
    expected = rows_of_spark(whole)
    assert whole.count() > 0
    for stop in STAGES[:-1]:
        root = f"{scratch}/stop-{stop}"
        assert run_pipeline(spark, small_pages, root, "2024-11-13", "k", stop_after=stop) is None
        assert completed_stages(spark, root, "k")[-1] == stop
        resumed = run_pipeline(spark, small_pages, root, "2024-11-13", "k")
        assert rows_of_spark(resumed) == expected


def test_refresh_rerun_replaces_layers(spark, small_pages, scratch):
    root = f"{scratch}/twice"
    first = rows_of_spark(run_pipeline(spark, small_pages, root, "2024-11-13", "a"))
    second = rows_of_spark(run_pipeline(spark, small_pages, root, "2024-11-13", "b"))
    assert first == second


def test_refresh_stage_error_propagates(spark, scratch):
    broken = spark.createDataFrame([(1, "A")], "page_id long, site string")
    with pytest.raises(Exception):
        run_pipeline(spark, broken, f"{scratch}/broken", "2024-11-13", "k")
    assert completed_stages(spark, f"{scratch}/broken", "k") == []


def test_silver_by_day_reprocess_replaces_only_that_day(spark, scratch):
    day1, day2 = datetime.date(2024, 10, 20), datetime.date(2024, 10, 21)
    rows = [
        (1, "Analista de Dados", "x", None, "Publicada há 3 dias", None, "Recife", "CLT", None, "d", day1),
        (1, "Analista de Dados", "x", None, "Publicada há 3 dias", None, "Recife", "CLT", None, "d", day1),
        (2, "Data Engineer", "y", None, "hoje", None, "SP", "PJ", None, "e", day2),
    ]
    schema = "id long, nome_vaga string, empresa string, nivel_experiencia string, data_publicacao string, " \
             "faixa_salario string, localizacao string, modelo_contrato string, beneficios string, descricao_vaga string, crawl_day date"
    df = spark.createDataFrame(rows, schema)
    path = f"{scratch}/by-day"
    INC.write_days(INC.silver_by_day(df), path)
    got = {(r.crawl_day, r.id): r.data_publicacao for r in read_layer(spark, path).collect()}
    assert got == {(day1, 1): "17/10/2024", (day2, 2): "21/10/2024"}
    changed = df.filter(F.col("crawl_day") == day2).withColumn("id", F.lit(3).cast("long"))
    INC.write_days(INC.silver_by_day(changed), path)
    got = {(r.crawl_day, r.id) for r in read_layer(spark, path).collect()}
    assert got == {(day1, 1), (day2, 3)}


def test_upsert_is_order_free_and_idempotent(spark, scratch):
    def t(day, hour):
        return datetime.datetime(2024, 11, day, hour, tzinfo=datetime.timezone.utc)

    cols = INC.CURRENT_COLUMNS
    base = ("t", "e", "", "d", "s", "l", "c", "b", "x")
    rows = [
        ("u1", 1, t(1, 8)) + base,
        ("u1", 2, t(3, 8)) + ("new",) + base[1:],
        ("u1", 3, t(3, 8)) + ("tie",) + base[1:],
        ("u2", 4, t(2, 9)) + base,
    ]
    schema = "url string, page_id long, fetched_at timestamp, " + ", ".join(f"{c} string" for c in cols[3:])
    expected = rows_of_spark(INC.latest_per_url(spark.createDataFrame(rows, schema)))
    for order in ([0, 1, 2, 3], [3, 2, 1, 0], [1, 3, 0, 2]):
        target = f"{scratch}/target-{''.join(map(str, order))}"
        for i in [*order, order[0]]:
            batch = spark.createDataFrame([(f"b{i}", *rows[i])], f"batch string, {schema}")
            current = INC.merge_batches(batch, target)
        assert rows_of_spark(current) == expected
    assert {r.url: r.nome_vaga for r in current.collect()} == {"u1": "tie", "u2": "t"}
    # The batch that held the latest page comes again without rows.
    again = INC.merge_batches(batch.filter("false"), target, batches=batch.select(F.lit("b2").alias("batch")))
    assert {r.url: r.nome_vaga for r in again.collect()} == {"u1": "new", "u2": "t"}


def made_pages(spark, page_id, title, url="u"):
    """One made-up site B page that is accepted."""
    html = (
        "<html><body><main><div><div><div><div><div><div>"
        f"<div><h1 class='ps-2 ps-md-0 h4 fw-bold m-0 ajuste-titulo-vaga'>{title}</h1>"
        "<p class='ps-2 ps-md-0 m-0 ajuste-nome-empresa'>Firma</p></div><div></div>"
        "<ul><li>Recife</li></ul></div></div></div><div><p class='mb-0'><small><b>hoje</b></small></p></div>"
        "<div><div><div><p>Sobre</p><div><p>python</p></div><p>Requisitos</p><p>sql</p></div></div></div>"
        "</div></div></div></main></body></html>"
    )
    seen = datetime.datetime(2024, 11, 1, 8)
    return spark.createDataFrame([(page_id, "B", "dados", 4, 1, url, seen.date(), seen, html)], DETAIL_PAGES_SCHEMA)


def test_refresh_never_returns_the_gold_of_other_pages(spark, scratch):
    """A complete run is not resumed, and repeated rows and urls count in what tells pages apart."""
    one, two = made_pages(spark, 1, "Data Engineer"), made_pages(spark, 2, "Data Analyst")
    tables = [one.union(one), two.union(two), one.union(two).union(two), one.union(one)]
    titles = [["Data Engineer"] * 2, ["Data Analyst"] * 2, ["Data Analyst"] * 2 + ["Data Engineer"], ["Data Engineer"] * 2]
    for pages, want in zip(tables, titles, strict=True):
        gold = run_pipeline(spark, pages, f"{scratch}/refresh", "2024-11-13")
        assert sorted(r.nome_vaga for r in gold.collect()) == want
    prints = {fingerprint(p) for p in [*tables, made_pages(spark, 1, "Data Engineer", "other").union(one)]}
    assert len(prints) == 4
    # A run that stopped goes on only for the same pages.
    run_pipeline(spark, one, f"{scratch}/stopped", "2024-11-13", stop_after="landing")
    assert [r.nome_vaga for r in run_pipeline(spark, two, f"{scratch}/stopped", "2024-11-13").collect()] == ["Data Analyst"]


def test_landing_files_stay_small_enough_for_one_task(spark, scratch):
    write_raw_csv(spark.range(25_000).coalesce(1), f"{scratch}/csv")
    assert len([f for f in os.listdir(f"{scratch}/csv") if f.endswith(".csv")]) == 3
    assert read_raw_csv(spark, f"{scratch}/csv", "id long").distinct().count() == 25_000
